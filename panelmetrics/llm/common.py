"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmetrics.session import fresh_root, shared_dir

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder, so
    that later steps neither recompute them nor lose them with an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, for large tables: Parquet takes less room than rows
    do.  The folder lies below the shared checkpoint folder and goes with it."""
    folder = fresh_root(df.sparkSession, "corpus")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def copy_key(value: str) -> Column:
    """128 bits that tell the values of a column apart, to group and join equal
    ones without moving them."""
    return F.array(F.xxhash64(value), F.xxhash64(F.lit(1), value))


def join_copies(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` joined with the one row that ``groups`` has for their ``key``.

    ``size`` names the column that says how many of the rows have a key.  Keys
    of more than a thousandth of all rows are under a thousand, so they are
    broadcast; what is left of ``rows`` is shuffled without a hot key.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) / 1000
    common = groups.filter(F.col(size) > limit)
    found = rows.join(F.broadcast(common), key)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return found.unionByName(others.join(groups.filter(F.col(size) <= limit), key))


def sample_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """All rows if there are at most ``rows``, else about that many, picked by
    a hash of ``key`` so that reruns pick the same ones."""
    total = df.count()
    if total <= rows:
        return df
    slots = 1 << 30
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(slots)) < int(slots * rows / total))


def literal_array(values: Iterable, kind: str) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast(f"array<{kind}>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has columns ``a`` and ``b``.  Returns one row per node that has
    an edge: ``node`` and ``root``, the same for all nodes of a component.
    Each round points every node at its least neighbour, follows the pointers
    to their ends and contracts the edges, which at least halves the nodes
    left.  No edges give no rows; loops and repeated edges change nothing.
    """
    edges = checkpoint(edges.select("a", "b").filter("a != b").distinct())
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = checkpoint(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root"))
        )
        if parent.isEmpty():
            return parent if labels is None else labels
        while True:
            up = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = checkpoint(parent.join(up, "root").select("node", "root", "top"))
            parent = jumped.select("node", F.col("top").alias("root"))
            if jumped.filter("root != top").isEmpty():
                break
        end = {side: parent.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")) for side in "ab"}
        edges = checkpoint(
            edges.join(end["a"], "a").join(end["b"], "b").filter("a_root != b_root").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
        )
        if labels is None:
            labels = parent
        else:
            moved = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
            labels = checkpoint(labels.join(moved, "root", "left").select("node", F.coalesce("top", "root").alias("root")))
