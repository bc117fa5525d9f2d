"""Importance resampling: draws documents whose words and word pairs resemble a
target text.  Lines that occur often are hashed once."""

from __future__ import annotations

from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, copy_key, join_copies, stored

BUCKETS = 10_000
#: What words consist of: digits, letters and everything beyond ASCII.
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: The first word of a line.
FIRST = rf"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+({LETTER}++)"
#: Byte by byte: upper case to lower, anything that is no part of a word to a space.
CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def feature_buckets(line: bytes, buckets: int) -> np.ndarray:
    """Buckets of a line's words and pairs of neighbouring words, by CRC-32."""
    words = line.translate(CLEAN).split()
    ones = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), ones))
    return (np.array([*ones, *pairs], np.int64) % buckets).astype("<u2")


def text_lines(texts: DataFrame) -> DataFrame:
    """Every line of every text that holds a word, with the row's other columns."""
    lines = texts.withColumn("line", F.explode(F.split("text", "\n"))).drop("text")
    return lines.filter(F.col("line").rlike(LETTER))


def hashed_lines(texts: DataFrame, buckets: int) -> DataFrame:
    """``key``, ``copies`` and the feature buckets of each distinct line."""

    def hashed(batches):
        for batch in batches:
            found = [feature_buckets(line.as_py(), buckets).tobytes() for line in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.binary())], ["key", "copies", "buckets"])

    lines = text_lines(texts.select("text")).groupBy("line").agg(F.count("*").alias("copies"))
    columns = lines.select(F.col("line").cast("binary"), copy_key("line").alias("key"), "copies")
    return stored(columns.mapInArrow(hashed, "key array<bigint>, copies bigint, buckets binary"))


def pairs_across_lines(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` of each pair of words that a line break separates, with the
    row's other columns."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(LETTER))
    first = F.transform(lines, lambda line: F.regexp_extract(line, FIRST, 1))
    last = F.transform(lines, lambda line: F.reverse(F.regexp_extract(F.reverse(line), FIRST, 1)))
    broken = texts.filter(F.contains("text", F.lit("\n"))).withColumns({"first": first, "last": last}).drop("text")
    before, after = F.slice("last", 1, F.greatest(F.size("last") - 1, F.lit(0))), F.slice("first", 2, F.size("first"))
    pairs = broken.withColumn("pair", F.explode(F.zip_with(before, after, lambda a, b: F.concat_ws(" ", a, b))))
    return pairs.withColumn("bucket", F.crc32(F.translate("pair", LETTERS, LETTERS.lower())) % buckets).drop("first", "last", "pair")


def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch of lines, and the number in each line."""
    lines = batch.column(batch.schema.get_field_index("buckets")).to_pylist()
    return np.frombuffer(b"".join(lines), "<u2"), np.array([len(line) // 2 for line in lines], np.int64)


def bucket_counts(lines: DataFrame, across: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket: those of each distinct line times its copies,
    and the pairs across lines."""

    def counted(batches):
        total = np.zeros(buckets)
        for batch in batches:
            found, sizes = unpacked(batch)
            copies = batch.column(0).to_numpy()
            total += np.bincount(found, np.repeat(copies, sizes), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total.astype(np.int64))], ["bucket", "n"])

    within = lines.select("copies", "buckets").mapInArrow(counted, "bucket bigint, n bigint")
    every = within.unionByName(across.groupBy("bucket").agg(F.count("*").alias("n")))
    counts = np.zeros(buckets, np.int64)
    for row in every.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target, in thousandths of a
    natural logarithm, rounded down; every bucket counts once more than seen."""
    s, t, add = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + add) / ((s + 1) * (t.sum() + add)))).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features`` and ``weight``, the mean gain of a document's
    features rounded down, for each ``doc_id``."""
    texts = docs.select("doc_id", "text")
    lines, across = hashed_lines(texts, buckets), stored(pairs_across_lines(texts, buckets))
    wanted = bucket_counts(hashed_lines(target, buckets), pairs_across_lines(target.select("text"), buckets), buckets)
    gain = gains(bucket_counts(lines, across, buckets), wanted)

    def valued(batches):
        for batch in batches:
            found, sizes = unpacked(batch)
            ends = np.cumsum(sizes)
            sums = np.concatenate([[0], np.cumsum(gain[found])])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])], ["key", "copies", "n", "gain"])

    values = checkpoint(lines.mapInArrow(valued, "key array<bigint>, copies bigint, n bigint, gain bigint"))
    places = text_lines(texts).select("doc_id", copy_key("line").alias("key"))
    by_bucket = docs.sparkSession.createDataFrame([(i, int(g)) for i, g in enumerate(gain)], "bucket long, gain long")
    parts = [
        join_copies(places, values, "key", "copies").select("doc_id", "n", "gain"),
        across.join(F.broadcast(by_bucket), "bucket").select("doc_id", F.lit(1).cast("long").alias("n"), "gain"),
        docs.select("doc_id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("gain")),
    ]
    total = parts[0].union(parts[1]).union(parts[2]).groupBy("doc_id").agg(F.sum("n").alias("n_features"), F.sum("gain").alias("gain"))
    mean = F.when(F.col("n_features") > 0, F.floor(F.col("gain") / F.col("n_features"))).otherwise(0)
    return total.select("doc_id", "n_features", mean.cast("long").alias("weight"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, those likelier in the target text first.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each
    ``doc_id``.  ``score`` adds Gumbel noise, seeded by ``doc_id``, to the
    weight: the highest scores are a draw without replacement in proportion to
    the exponential of the weights.  Of the documents with at least
    ``min_words`` words, that share is drawn and ranked from 1, ties to the
    smaller ``doc_id``; ``rank`` is null for the others.

    A null, empty or wordless text has no features and weight 0.  Equal texts
    have equal weights and their own noise.  Rows that share a ``doc_id`` count
    as parts of one document, null being one such id.  No documents give no
    rows; an empty target makes rare features count more.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = checkpoint(weigh(docs, target).withColumn("score", (F.col("weight") + noise).cast("long")))

    # A text of w words has 2 * w - 1 features.  Scores are whole thousandths,
    # so there are few of them; ranks are found by score, then within a score.
    enough = scored.filter(F.col("n_features") >= 2 * min_words - 1)
    sizes = checkpoint(enough.groupBy("score").agg(F.count("*").alias("size")))
    drawn = (sizes.agg(F.sum("size")).first()[0] or 0) * percent // 100
    before = F.sum("size").over(Window.orderBy(F.desc("score"))) - F.col("size")
    starts = sizes.withColumn("before", before).filter(F.col("before") < drawn)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = enough.join(starts, "score").select("doc_id", (F.col("before") + place).cast("long").alias("rank")).filter(F.col("rank") <= drawn)
    found = scored.join(ranked.withColumnRenamed("doc_id", "drawn_id"), F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left")
    return found.select("doc_id", "n_features", "weight", "score", "rank")
