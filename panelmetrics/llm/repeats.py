"""Remove long byte strings that occur more than once, by a run-length index."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, stored
from panelmetrics.llm.grams import CHUNK, gram_hashes, minimizers

#: Bytes of the grams that anchor a string.
GRAM = 32
#: Stretches that one index holds, about.
INDEXED = 4000


def anchors(data: bytes, length: int) -> list[np.ndarray]:
    """Anchor hash, first and last start, and the hashes of the strings there.

    Every string of ``length`` bytes is anchored by its least gram.  Strings
    that follow each other with the same anchor form one stretch; equal
    strings have equal anchors at equal distance.
    """
    codes, parts = np.frombuffer(data, np.uint8), []
    window = length - GRAM + 1
    for offset in range(0, max(len(codes) - length + 1, 0), CHUNK):
        chunk = codes[offset : offset + CHUNK + length - 1]
        grams, strings = gram_hashes(chunk, GRAM), gram_hashes(chunk, length)
        places = minimizers(grams, window)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        parts.append(np.stack([grams[places[first]].view(np.int64), first + offset, last + offset, strings[first].view(np.int64), strings[last].view(np.int64)]))
    return list(np.concatenate(parts, axis=1)) if parts else [np.zeros(0, np.int64)] * 5


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def anchored(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                columns = anchors((text.as_py() or "").encode("utf-8", "replace"), length)
                if len(columns[0]):
                    ids = pa.array([doc_id.as_py()] * len(columns[0]), batch.schema.field(0).type)
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "anchor", "low", "high", "head", "tail"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(anchored, f"doc_id {kind}, anchor bigint, low bigint, high bigint, head bigint, tail bigint")


def ascending(numbers: np.ndarray) -> np.ndarray:
    """Places of the ``numbers``, none negative, from least to greatest.  Sorting
    by 16 bits at a time takes far less time than comparing."""
    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, int(numbers.max()).bit_length(), 16):
        order = order[np.argsort((numbers >> shift & 0xFFFF).astype(np.uint16)[order], kind="stable")]
    return order


def dense(numbers: np.ndarray) -> np.ndarray:
    """The ``numbers`` replaced by their ranks among the different ones."""
    order = ascending(numbers)
    ranks = np.empty(len(numbers), np.int64)
    ranks[order] = np.cumsum(np.diff(numbers[order], prepend=numbers[order[0]]) != 0)
    return ranks


class RunLengthIndex:
    """Burrows-Wheeler transform of a text, kept as runs with samples at their ends.

    Where neighbours in the sorted suffixes are preceded by the same byte, the
    match one byte earlier is one longer.  So the length of the match with a
    neighbour is needed only where runs begin and end; in between it falls by
    one from byte to byte.
    """

    def __init__(self, text: np.ndarray, longest: int):
        """``text`` holds bytes as numbers below 256, and a different larger
        number after each stretch; no stretch is longer than ``longest``, so
        the last level tells all suffixes apart.  Level k numbers the strings of 2**k bytes in
        their order; the numbers are made dense when they get too large."""
        self.size = len(text)
        levels = [text]
        while 1 << len(levels) - 1 < longest:
            rank, step = levels[-1], 1 << len(levels) - 1
            if rank.max() >= 1 << 31:
                rank = dense(rank)
            after = np.zeros_like(rank)
            after[:-step] = rank[step:] + 1
            levels.append(rank * (rank.max() + 2) + after)
        suffixes = ascending(levels[-1])
        before = text[suffixes - 1]
        begins = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        ends = np.append(begins[1:], self.size) - 1
        self.samples = []
        for at, other in ((begins[1:], begins[1:] - 1), (ends[:-1], ends[:-1] + 1)):
            self.samples.append((suffixes[at], self.matching(levels, suffixes[at], suffixes[other])))
        self.samples[0] = tuple(np.append(x, y) for x, y in zip(self.samples[0], (suffixes[0], 0)))
        self.samples[1] = tuple(np.append(x, y) for x, y in zip(self.samples[1], (suffixes[-1], 0)))

    def matching(self, levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            x, y = a + length, b + length
            inside = np.maximum(x, y) < self.size
            x, y = np.minimum(x, self.size - 1), np.minimum(y, self.size - 1)
            length += (inside & (levels[level][x] == levels[level][y])).astype(np.int64) << level
        return length

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest match elsewhere."""
        longest = np.zeros(self.size, np.int64)
        for places, lengths in self.samples:
            value, last = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
            value[places], last[places] = lengths, places
            last = np.maximum.accumulate(last)
            longest = np.maximum(longest, value[last] - (np.arange(self.size) - last))
        return longest


def repeated_parts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Spans covered by strings of ``length`` bytes that another stretch holds too."""
    stretches = [np.frombuffer(x, np.uint8).astype(np.int64) for x in rows["bytes"]]
    sizes = np.array([len(x) + 1 for x in stretches])
    begin = np.cumsum(sizes) - sizes
    text = np.concatenate([np.append(x, 256 + i) for i, x in enumerate(stretches)])
    long = RunLengthIndex(text, 2 * length).matching_statistics() >= length
    edges = np.flatnonzero(np.diff(np.concatenate([[0], long.astype(np.int8), [0]])))
    first, last = edges[::2], edges[1::2] - 1
    owner = np.searchsorted(begin, first, "right") - 1
    shift = rows["low"].to_numpy()[owner] - begin[owner]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[owner], "start": first + shift, "end": last + shift + length})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start``, ``end`` of bytes in strings that occur elsewhere; spans may overlap.

    Stretches that are equal throughout are repeated throughout.  The others
    that share an anchor, each different one once, are indexed together.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(find_stretches(docs, length))
    stretch = ["anchor", "head", "tail"]
    kinds = found.groupBy(*stretch).agg(F.count("*").alias("same"), F.min(F.struct("doc_id", "low", "high")).alias("one"))
    several = kinds.groupBy("anchor").agg(F.sum("same").alias("all"), F.count("*").alias("different")).filter(F.col("all") > 1)
    kinds = checkpoint(kinds.join(several.select("anchor", "different"), "anchor"))
    equal = found.join(kinds.filter("same > 1").select(*stretch), stretch).select("doc_id", F.col("low").alias("start"), (F.col("high") + length).alias("end"))

    unlike = kinds.filter("different > 1").select("one.*", "anchor")
    wanted = unlike.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "low", "high")).alias("wanted"))
    cut = F.explode("wanted").alias("w")
    data = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("data"), cut)
    pieces = data.select("doc_id", "w.anchor", "w.low", F.substring("data", F.col("w.low").cast("int") + 1, (F.col("w.high") - F.col("w.low") + length).cast("int")).alias("bytes"))
    indexes = max(1, unlike.count() // INDEXED)
    index = F.pmod(F.xxhash64("anchor"), F.lit(indexes)).alias("index")
    partly = pieces.groupBy(index).applyInPandas(lambda rows: repeated_parts(rows, length), f"doc_id {id_kind}, start bigint, end bigint")
    return equal.unionByName(partly)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of each row.

    Every byte goes that lies in a string of ``length`` bytes that also starts
    anywhere else in the table, the same document included.  Strings never
    cross documents; null and empty texts keep nothing and lose nothing.  A
    repeated row is a copy, so both lose all long strings.  Rows without
    doc_id are left out.
    """
    docs = docs.filter("doc_id is not null")
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def removed(batches):
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(i) for i in (1, 2, 3))):
                data = (text.as_py() or "").encode("utf-8", "replace")
                change = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, ends.values.to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(removed, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
