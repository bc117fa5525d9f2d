"""Approximate nearest neighbours: a graph by NN-descent, searched greedily."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics.llm.common import checkpoint, sample_rows

#: Neighbours each node keeps.
DEGREE = 20
#: Rounds of neighbours of neighbours.
ROUNDS = 2
#: Random groupings that the first neighbours come from, and nodes to a group, about.
STARTS, GROUP_NODES = 6, 512
#: Nodes a search keeps in view, and how near a new one must rank for it to go on.
VIEW, NEAR = 300, 40
PIVOTS = 1000
#: Nodes that a lonely one is compared with; one with fewer neighbours than this is lonely.
SAMPLE, FEW = 1000, 10


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), F.lit(2.0)))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda sum_, s: sum_ + s))


def nearest(edges: DataFrame, count: int, by: str = "id") -> DataFrame:
    """The ``count`` shortest edges of each node."""
    order = Window.partitionBy(by).orderBy("length", "other" if by == "id" else "id")
    return edges.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).drop("place")


def pair_lengths(vectors: np.ndarray) -> np.ndarray:
    """Distances between all rows of each matrix in a stack."""
    squares = np.einsum("pmd,pmd->pm", vectors, vectors)
    return np.sqrt(np.maximum(squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1), 0))


def first_neighbours(nodes: DataFrame, total: int, seed: int) -> DataFrame:
    """Edges between nodes that random hyperplanes leave on the same sides."""
    bits = max(0, math.ceil(math.log2(max(total, 1) / GROUP_NODES)))

    def sided(batches):
        for rows in batches:
            vectors = np.stack(rows["vector"].to_numpy())
            for start in range(STARTS):
                planes = np.random.default_rng([seed, start]).normal(size=(vectors.shape[1], max(bits, 1)))
                side = ((vectors @ planes > 0) @ (1 << np.arange(max(bits, 1)))) if bits else np.zeros(len(rows), int)
                yield pd.DataFrame({"id": rows["id"], "vector": rows["vector"], "side": side * STARTS + start})

    sides = nodes.mapInPandas(sided, "id bigint, vector array<float>, side bigint")
    sizes = sides.groupBy("side").agg(F.ceil(F.count("*") / (4 * GROUP_NODES)).alias("parts"))
    part = F.pmod(F.xxhash64("id", "side"), F.col("parts"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.float64)
        lengths = pair_lengths(vectors[None])[0]
        np.fill_diagonal(lengths, np.inf)
        keep = min(DEGREE, len(ids) - 1)
        near = np.argpartition(lengths, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(ids), 0), int)
        mine = np.repeat(np.arange(len(ids)), keep)
        return pd.DataFrame({"id": ids[mine], "other": ids[near.ravel()], "length": lengths[mine, near.ravel()]})

    grouped = sides.join(sizes, "side").withColumn("part", part).groupBy("side", "part")
    return grouped.applyInPandas(linked, "id bigint, other bigint, length double")


def meet_neighbours(nodes: DataFrame, edges: DataFrame, total: int) -> DataFrame:
    """New edges between nodes that have a neighbour in common.

    Every node is a pivot for its neighbours and for the nearest nodes it is a
    neighbour of.  Members of a pivot meet in one task; only pairs shorter than
    a member's longest edge come back.
    """
    back = nearest(edges, DEGREE, by="other")
    members = edges.select(F.col("id").alias("pivot"), F.col("other").alias("id")).union(back.select(F.col("other").alias("pivot"), "id")).distinct()
    longest = edges.groupBy("id").agg(F.max("length").alias("longest"))
    known = nodes.join(longest, "id")
    batch = F.pmod(F.xxhash64("pivot"), F.lit(max(1, total // PIVOTS)))

    def met(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pivot", kind="stable")
        pivots, begin, count = np.unique(rows["pivot"].to_numpy(), return_index=True, return_counts=True)
        vectors, ids = np.stack(rows["vector"].to_numpy()).astype(np.float64), rows["id"].to_numpy()
        bound, found = rows["longest"].to_numpy(), []
        for at in range(0, len(pivots), 128):
            width = count[at : at + 128].max()
            slot = begin[at : at + 128, None] + np.minimum(np.arange(width), count[at : at + 128, None] - 1)
            real = np.arange(width) < count[at : at + 128, None]
            lengths = pair_lengths(vectors[slot])
            good = (lengths < bound[slot][:, :, None]) & real[:, :, None] & real[:, None, :] & (slot[:, :, None] != slot[:, None, :])
            p, a, b = np.nonzero(good)
            found.append(pd.DataFrame({"id": ids[slot[p, a]], "other": ids[slot[p, b]], "length": lengths[p, a, b]}))
        every = pd.concat(found)
        return every.sort_values("length").drop_duplicates(["id", "other"]).groupby("id").head(DEGREE)

    return members.join(known, "id").withColumn("batch", batch).groupBy("batch").applyInPandas(met, "id bigint, other bigint, length double")


def lead_in(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges from nodes that have hardly any to the nearest of a sample of all
    nodes, so that a search from a vector far off the others reaches them."""
    known = edges.groupBy("id").count().filter(F.col("count") >= FEW)
    sample = sample_rows(nodes, "id", SAMPLE).toPandas()
    ids = sample["id"].to_numpy()

    def led(batches):
        for rows in batches:
            for node, vector in zip(rows["id"], rows["vector"]):
                lengths = np.linalg.norm(np.stack(sample["vector"].to_numpy()).astype(np.float64) - vector, axis=1)
                near = [i for i in np.argsort(lengths, kind="stable")[: DEGREE + 1] if ids[i] != node][:DEGREE]
                yield pd.DataFrame({"id": node, "other": ids[near], "length": lengths[near]})

    return nodes.join(known, "id", "left_anti").select("id", "vector").mapInPandas(led, "id bigint, other bigint, length double")


def neighbour_graph(nodes: DataFrame, seed: int = 7) -> DataFrame:
    """``id``, ``other``, ``length``: each node's nearest nodes, found by
    letting neighbours of neighbours meet, round after round."""
    total = nodes.count()
    edges = checkpoint(nearest(first_neighbours(nodes, total, seed).dropDuplicates(["id", "other"]), DEGREE))
    if total:
        edges = checkpoint(edges.unionByName(lead_in(nodes, edges)).dropDuplicates(["id", "other"]))
    for _ in range(ROUNDS):
        new = meet_neighbours(nodes, edges, total)
        edges = checkpoint(nearest(edges.unionByName(new).groupBy("id", "other").agg(F.min("length").alias("length")), DEGREE))
    return edges


def greedy_search(nodes: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """``query``, ``other`` and ``length`` of the nodes in view at the end of each search.

    Every query (``query``, ``vector``) starts at its own node.  In each round it
    looks at all neighbours of the nodes new in its view, and it stops when a
    round brings none among its ``NEAR`` nearest."""
    both = graph.select("id", "other").union(nearest(graph, DEGREE, by="other").select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()
    both, queries = checkpoint(both), checkpoint(queries)
    theirs = nodes.select(F.col("id").alias("other"), F.col("vector").alias("theirs"))
    whole = Window.partitionBy("query")
    order = whole.orderBy("length", "other")
    goes = F.col("new") & (F.min(F.when(F.col("new"), F.col("place"))).over(whole) <= NEAR)
    view = queries.select("query", F.col("query").alias("other"), F.lit(0.0).alias("length"), F.lit(True).alias("goes"))
    while not (going := view.filter("goes")).isEmpty():
        reached = going.select("query", F.col("other").alias("id")).join(both, "id").select("query", "other").distinct()
        fresh = reached.join(view, ["query", "other"], "left_anti")
        measured = fresh.join(queries, "query").join(theirs, "other")
        added = measured.select("query", "other", distance(F.col("vector"), F.col("theirs")).alias("length"), F.lit(True).alias("new"))
        seen = view.select("query", "other", "length", F.lit(False).alias("new")).unionByName(added)
        kept = seen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= VIEW)
        view = checkpoint(kept.select("query", "other", "length", goes.alias("goes")))
    return view.select("query", "other", "length")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest rows
    found for every query row, by Euclidean distance, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors that are null, zero or
    not finite throughout take no part.  Equal vectors are one node of the
    graph, so that a heap of copies cannot cut a query off from the rest; the
    copies of smallest id return with their node.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).filter(usable(F.col("vector")))
    rows = checkpoint(rows.withColumn("slice", F.pmod("vec_id", F.lit(64))))
    nodes = checkpoint(rows.groupBy("vector").agg(F.min("vec_id").alias("id")).select("id", "vector"))
    graph = neighbour_graph(nodes)

    by_slice, by_vector = (Window.partitionBy("vector", *more).orderBy("vec_id") for more in (["slice"], []))
    first = rows.withColumn("place", F.row_number().over(by_slice)).filter(F.col("place") <= k + 1)
    first = first.withColumn("place", F.row_number().over(by_vector)).filter(F.col("place") <= k + 1)
    copies = first.join(nodes, "vector").select(F.col("id").alias("other"), "vec_id")
    asked = rows.filter(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"), "vector")
    found = greedy_search(nodes, graph, asked.select("query", "vector").dropDuplicates(["query"]))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    every = asked.select("query_id", "query").join(found, "query").join(copies, "other").filter("vec_id != query_id")
    ranked = every.select("query_id", "vec_id", F.col("length").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
