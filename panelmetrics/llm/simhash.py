"""Near-duplicate groups by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, components, literal_array

SEED = 42
#: Shingles whose bits are counted at a time, which bounds memory for long texts.
CHUNK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """64-bit fingerprint: each bit is the majority over the shingles' hashes."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), len(tokens) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start : start + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of each row.

    Letters A-Z count as lower case; a text of fewer than ``words`` words is
    one shingle; a null or wordless text has fingerprint 0.
    """

    def hashed(batches):
        for batch in batches:
            fps = [simhash(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fp bigint")


def segment_flips(radius: int, segments: int = 4) -> list[int]:
    """Masks that flip at most ``radius`` bits, listed segment by segment for
    single flips; as signed longs."""
    width = 64 // segments
    masks = [0] + [1 << bit for s in range(segments) for bit in range(s * width, (s + 1) * width)]
    masks += [sum(1 << bit for bit in bits) for k in range(2, radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most
    ``max_bits`` apart.

    Every fingerprint is entered in the table under each value of the small
    Hamming ball around it, flipped within one segment while the others stay
    exact.  Two fingerprints within ``max_bits`` meet under a value halfway
    between them.  An entry holds at most one ball of fingerprints, however
    many near copies a text has; its members are linked to the least one after
    the complete distance is checked.  So links grow with the fingerprints,
    not with the pairs.  ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    flips = literal_array(segment_flips(max_bits // 2), "bigint")
    entries = prints.select("fp", F.explode(F.transform(flips, lambda m: F.col("fp").bitwiseXOR(m))).alias("entry"))
    least = F.min("fp").over(Window.partitionBy("entry"))
    met = entries.select("fp", least.alias("least")).filter("fp != least")
    return met.filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= max_bits).select(F.col("fp").alias("a"), F.col("least").alias("b"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp`` and ``component_id``,
    the smallest doc_id reachable over links of at most ``max_bits`` bits.

    Exact copies share a fingerprint and are handled as one.  Rows repeated in
    ``docs`` are repeated in the result; an empty table gives no rows.
    """
    hashed = checkpoint(fingerprints(docs, words))
    prints = checkpoint(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_fingerprints(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    lead = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(lead, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the row of the smallest doc_id of each group, once if it
    is repeated; rows without doc_id all stay."""
    groups = near_duplicate_groups(docs, words, max_bits)
    first = docs.join(groups.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.unionByName(docs.filter("doc_id is null"))
