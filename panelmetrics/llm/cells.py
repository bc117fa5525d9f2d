"""Near-duplicate vectors: spherical k-means deals vectors into cells, cosines
are computed block by block within cells, and one vector of each group stays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, components, copy_key, join_copies, sample_rows, stored
from panelmetrics.llm.neighbours import usable
from panelmetrics.llm.whitening import matrix

#: Vectors that the centres are fitted on, at least, and to each centre.
SAMPLE, SAMPLE_PER_CELL = 20_000, 40
#: Centres nearer to each other than this cosine are one.
SAME_CENTRE = 0.8
#: A vector also visits cells whose centre is this much less similar than its own.
MARGIN = 0.15
#: Vectors in a block.
BLOCK = 1024
#: Angles differ by less than this through rounding.
ROUNDING = 1e-6

BLOCK_FIELDS = "cell int, visits boolean, low double, high double, size bigint, first bigint, nodes array<bigint>, weights array<bigint>, vectors binary"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision, however large or small."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def apart(centres: np.ndarray) -> np.ndarray:
    """The centres without those that are nearly equal to an earlier one, so
    that a heap of near copies is not cut into many cells."""
    kept: list[int] = []
    for i, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < SAME_CENTRE:
            kept.append(i)
    return centres[kept]


def spherical_means(vectors: np.ndarray, count: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """At most ``count`` unit centres of unit ``vectors``."""
    centres = apart(vectors[np.random.default_rng(seed).permutation(len(vectors))[:count]])
    for _ in range(rounds):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = apart(np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres))
    return centres


def deal(nodes: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every node in its own cell and, as a visitor, in earlier cells nearly as
    close, with its angle to the cell's centre.  Two vectors of different cells
    can then only meet in the earlier one, so no pair counts twice."""

    def dealt(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                if not len(part):
                    continue
                near = unit(matrix(part.column(2))) @ centres.T
                own, best = near.argmax(axis=1), near.max(axis=1)
                here = (near >= best[:, None] - MARGIN) & (np.arange(len(centres)) < own[:, None])
                here[np.arange(len(own)), own] = True
                row, cell = np.nonzero(here)
                taken = part.take(pa.array(row))
                added = [pa.array(cell.astype(np.int32)), pa.array(cell != own[row]), pa.array(np.arccos(np.clip(near[row, cell], -1, 1)))]
                yield pa.RecordBatch.from_arrays([*taken.columns, *added], ["node", "weight", "vector", "cell", "visits", "angle"])

    fields = "node bigint, weight bigint, vector array<float>, cell int, visits boolean, angle double"
    return nodes.select("node", "weight", "vector").mapInArrow(dealt, fields)


def pack(dealt: DataFrame) -> DataFrame:
    """Blocks of vectors that share a cell and have similar angles to its centre."""

    def block(part: pd.DataFrame) -> dict:
        ends = part.iloc[[0, -1]]
        return {
            "cell": ends["cell"].iloc[0], "visits": ends["visits"].iloc[0], "low": ends["angle"].iloc[0], "high": ends["angle"].iloc[1],
            "size": part["weight"].sum(), "first": ends["node"].iloc[0], "nodes": part["node"].to_numpy(), "weights": part["weight"].to_numpy(),
            "vectors": np.stack(part["vector"].to_numpy()).astype("<f4").tobytes(),
        }

    def packed(batches):
        left = None
        for rows in batches:
            rows = rows if left is None else pd.concat([left, rows], ignore_index=True)
            if not len(rows):
                continue
            new = (rows["cell"] != rows["cell"].shift()) | (rows["visits"] != rows["visits"].shift())
            begins = np.flatnonzero(new)
            spans = [(a, min(a + BLOCK, b)) for s, b in zip(begins, [*begins[1:], len(rows)]) for a in range(s, b, BLOCK)]
            if spans[:-1]:
                yield pd.DataFrame([block(rows.iloc[a:b]) for a, b in spans[:-1]])
            left = rows.iloc[spans[-1][0] :]
        if left is not None and len(left):
            yield pd.DataFrame([block(left)])

    order = ["cell", "visits", "angle", "node"]
    return dealt.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(packed, BLOCK_FIELDS)


def joined_groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between rows and columns: the least row that each
    row, and each column, is connected with (the number of rows if none)."""
    none = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        least = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        if (least == rows).all():
            return rows, columns
        rows = least


def compare(pairs: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``other`` for what is linked in pairs of blocks:
    how many vectors each node is linked with, and one it is connected with."""

    def compared(batches):
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (unit(np.frombuffer(row[side]["vectors"], "<f4").reshape(len(row[side]["nodes"]), -1)) for side in "ab")
                linked = a @ b.T >= cosine
                if row["same"]:
                    np.fill_diagonal(linked, True)
                (nodes, weights), (others, counts) = ((np.array(row[s]["nodes"]), np.array(row[s]["weights"])) for s in "ab")
                rows, columns = joined_groups(linked)
                found = [(nodes, linked @ counts, rows)] + ([] if row["same"] else [(others, weights @ linked, columns)])
                for ids, links, group in found:
                    hit = links > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(nodes[group[hit]])], ["node", "links", "other"])

    return pairs.select("a", "b", "same").mapInArrow(compared, "node bigint, links bigint, other bigint")


def links(nodes: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``other``, as ``compare`` gives them, over all cells.

    Angles to the centre bound the angle between two vectors: it is at most
    their sum and at least their difference.  Pairs of blocks that this decides
    are counted without looking at their vectors, so a heap of near copies
    around a centre costs no more than its size.
    """
    blocks = stored(pack(deal(nodes, centres)))
    wide = math.acos(cosine)
    payload = F.struct("nodes", "weights", "vectors")
    blocks = blocks.withColumn("block", F.struct("visits", "low", "high", "first"))
    heads = checkpoint(blocks.select("cell", "block", "size"))
    left = heads.filter("not block.visits").select("cell", F.col("block").alias("x"), F.col("size").alias("x_size"))
    right = heads.select("cell", F.col("block").alias("y"), F.col("size").alias("y_size"))
    near = (F.col("y.visits") | (F.col("x") <= F.col("y"))) & (
        F.greatest(F.col("x.low") - F.col("y.high"), F.col("y.low") - F.col("x.high")) <= wide + ROUNDING
    )
    pairs = checkpoint(left.join(right, "cell").filter(near).withColumn("sure", F.col("x.high") + F.col("y.high") <= wide - ROUNDING))

    sides = {s: blocks.select("cell", F.col("block").alias(at), payload.alias(s)) for s, at in (("a", "x"), ("b", "y"))}
    open_pairs = pairs.filter("not sure").join(sides["a"], ["cell", "x"]).join(sides["b"], ["cell", "y"])
    measured = compare(open_pairs.withColumn("same", F.col("x") == F.col("y")), cosine)

    sure = pairs.filter("sure")
    both = sure.select("cell", F.col("x").alias("block"), F.col("y_size").alias("links"), F.col("y").alias("to")).union(
        sure.filter("x != y").select("cell", "y", "x_size", "x")
    )
    totals = both.groupBy("cell", "block").agg(F.sum("links").alias("links"), F.min_by("to.first", "to.high").alias("other"))
    counted = blocks.join(totals, ["cell", "block"]).select(F.explode("nodes").alias("node"), "links", "other")
    return measured.unionByName(counted)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, cells: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two rows are linked if the cosine of their ``embedding``, in double
    precision, is at least ``cosine``; ``n_links`` counts a row's links.  Linked
    rows form groups, named by their smallest ``vec_id``, and that row is kept.
    No pair below ``cosine`` is linked.  Pairs well above it are found all; of
    pairs just at it, a few in a hundred can be missed where they lie on both
    sides of a border between cells.

    Equal vectors are compared once.  Vectors that are null, zero or hold null
    or non-finite entries have no links.  Repeated ids must not occur; no rows
    give no rows.  All vectors must have the same length.  ``cells`` is by
    default an eighth of the square root of the number of distinct vectors.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    good = rows.filter(usable(F.col("vector"))).withColumn("key", copy_key("vector"))
    grouped = good.groupBy("key").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.min_by("vector", "vec_id").alias("vector"))
    nodes = stored(grouped)
    cells = cells or math.ceil(math.sqrt(nodes.count()) / 8)
    sample = sample_rows(nodes.select("node", "vector"), "node", max(SAMPLE, SAMPLE_PER_CELL * cells)).orderBy("node").toPandas()["vector"]
    alone = rows.filter(~usable(F.col("vector"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if len(sample):
        found = checkpoint(links(nodes, spherical_means(unit(np.stack(sample.to_numpy())), cells), cosine))
        roots = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))  # each group's least node
        counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
        results = nodes.select("key", "node", "weight").join(counts, "node").join(roots, "node", "left")
        each = join_copies(good.select("vec_id", "key"), checkpoint(results), "key", "weight")
        alone = alone.unionByName(each.select("vec_id", "n_links", F.coalesce("root", "node").alias("component_id")))
    return alone.withColumn("kept", F.col("vec_id") == F.col("component_id"))
