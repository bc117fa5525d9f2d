"""Find benchmark passages in documents: q-gram lemma filter, then alignment."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.grams import folded, gram_hashes

#: Characters per gram; a power of two.
GRAM = 8
#: Edits allowed per character of a benchmark item.
EDIT_RATE = 0.1
#: Characters of benchmark text held by a task at a time, about.
BLOCK_CHARS = 1_000_000
#: Characters of a document hashed at a time.
CHUNK = 1 << 20
FILTER_BITS = 22


@dataclass
class Item:
    item_id: object
    codes: np.ndarray
    edits: int
    shared: int


class GramIndex:
    """Where each gram of the benchmark items occurs."""

    def __init__(self, items: list[tuple[object, str]]):
        self.items, hashes, places, numbers = [], [], [], []
        for item_id, text in items:
            codes = folded(text)
            if len(codes) < GRAM:
                continue
            # Enough grams must survive the edits; short items get fewer edits.
            edits = min(int(EDIT_RATE * len(codes)), (len(codes) - GRAM) // GRAM)
            shared = len(codes) - GRAM + 1 - edits * GRAM
            own = gram_hashes(codes, GRAM)
            hashes.append(own)
            places.append(np.arange(len(own)))
            numbers.append(np.full(len(own), len(self.items)))
            self.items.append(Item(item_id, codes, edits, shared))
        self.edits = np.array([item.edits for item in self.items], int)
        self.shared = np.array([item.shared for item in self.items], int)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes = self.hashes[order]
        self.places = np.concatenate(places)[order] if places else order
        self.numbers = np.concatenate(numbers)[order] if numbers else order
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def shared_grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in the document, item and position in it, for each shared gram."""
        at, numbers, places = [], [], []
        for start in range(0, max(len(codes) - GRAM + 1, 0), CHUNK):
            hashes = gram_hashes(codes[start : start + CHUNK + GRAM - 1], GRAM)
            likely = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(self.hashes, hashes[likely], side) for side in ("left", "right"))
            count = last - first
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            entry = np.repeat(first, count) + within
            at.append(start + np.repeat(likely, count))
            numbers.append(self.numbers[entry])
            places.append(self.places[entry])
        if not at:
            return (np.zeros(0, int),) * 3
        return np.concatenate(at), np.concatenate(numbers), np.concatenate(places)

    def find(self, text: str) -> list[tuple[object, int, int, int]]:
        """(item_id, start, end, edits) of every item found in the text."""
        codes = folded(text)
        at, numbers, places = self.shared_grams(codes)
        own = (np.bincount(numbers, minlength=len(self.items)) >= self.shared)[numbers]
        at, numbers, places = at[own], numbers[own], places[own]
        # Each diagonal lies in two bands, so that an occurrence, whose
        # diagonals drift by its edits at most, lies whole in one of them.  Its
        # grams are counted by place in the item, so repeats count once.
        bands = (at - places) // (self.edits[numbers] + 1)
        rows = np.stack([np.tile(numbers, 2), np.append(bands, bands - 1), np.tile(places, 2)])
        rows = rows[:, np.lexsort(rows[::-1])]
        rows = rows[:, np.append(True, np.diff(rows).any(axis=0))[: rows.shape[1]]]
        first = np.flatnonzero(np.append(True, np.diff(rows[:2]).any(axis=0))[: rows.shape[1]])
        shared = np.diff(np.append(first, rows.shape[1]))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for number, band in rows[:2, first[shared >= self.shared[rows[0, first]]]].T.tolist():
            item, width = self.items[number], int(self.edits[number]) + 1
            match = align(item.codes, codes, band * width - item.edits, (band + 2) * width + item.edits, item.edits)
            if match:
                start, end, edits = match
                found[number, end] = min(found.get((number, end), (edits, start)), (edits, start))
        return [(self.items[n].item_id, start, end, edits) for (n, end), (edits, start) in sorted(found.items())]


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the item's best alignment on the diagonals from
    ``low`` to ``high`` of the text, if it needs ``edits`` at most.  Each cell
    holds edits and start in one number, so that the least of them is the
    alignment with fewest edits."""
    first = max(0, low)
    region = text[first : len(item) + high]
    exact = region.tobytes().find(item.tobytes())
    while exact >= 0 and exact % 4:
        exact = region.tobytes().find(item.tobytes(), exact + 1)
    if exact >= 0:
        return first + exact // 4, first + exact // 4 + len(item), 0
    one, before = 1 << 32, first - low
    steps = np.arange(high - low + 1, dtype=np.int64)
    row, price = steps.copy(), steps * one
    # Before and past the text stands a character that no item has.
    padded = np.pad(region.astype(np.int64), (before, len(item) + high - first - len(region)), constant_values=-1)
    for place, code in enumerate(item):
        best = row + one * (padded[place : place + len(steps)] != code)
        np.minimum(best[:-1], row[1:] + one, out=best[:-1])
        row = np.minimum.accumulate(best - price) + price
    ahead = int(np.argmin(row >> 32))
    cost, start = int(row[ahead] >> 32), int(row[ahead] & (one - 1))
    return (max(0, low + start), min(low + len(item) + ahead, len(text)), cost) if cost <= edits else None


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` (code points) and ``edits`` of
    every benchmark item found in a document with at most 10 % edits.

    Case and kind of white space don't matter.  Items of fewer than eight
    characters say too little and are not searched; null texts hold nothing.
    Repeated documents are each reported.  The items are held in memory in
    blocks of bounded size, and every block is searched in all documents.
    """
    items = benchmark.select("item_id", "text").filter(F.length("text") >= GRAM).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, start bigint, end bigint, edits int"
    found = None
    for block in range(blocks):
        held = [(r.item_id, r.text) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        part = docs.select("doc_id", "text").mapInArrow(search(held), schema)
        found = part if found is None else found.unionByName(part)
    return found


def search(items: list[tuple[object, str]]):
    def searched(batches):
        index = GramIndex(items)
        for batch in batches:
            rows = [
                (doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) for match in index.find(text.as_py() or "")
            ]
            names = ["doc_id", "item_id", "start", "end", "edits"]
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows]).cast(
                    pa.schema([("doc_id", batch.schema.field(0).type), ("item_id", pa.array([items[0][0]]).type), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())])
                )

    return searched


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
