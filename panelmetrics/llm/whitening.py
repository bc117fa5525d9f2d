"""Whitening of vectors: afterwards their components are uncorrelated and
have unit variance.  Equal vectors are measured and whitened once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics.llm.common import copy_key, join_copies, stored

#: Components whose variance is below this share of the greatest are rounding noise.
NOISE = 1e-12


@dataclass
class Whitening:
    """What ``whiten`` found.

    ``rows`` has ``vec_id``, ``whitened`` (array of doubles) and ``deviation``.
    ``explained`` lists each component's share of the variance, and
    ``identity_error`` is the largest entry of the whitened vectors' covariance
    minus the identity.  ``fitted`` counts the vectors of the fit.
    """

    rows: DataFrame
    fitted: int
    explained: list[float]
    identity_error: float


def matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def finite(vector: Column) -> Column:
    """Neither null nor empty, and every entry a finite number."""
    number = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & number, F.lit(False))


def summed(groups: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all ``groups`` of what ``measure`` makes of their vectors and
    weights.  Tasks add up their rows first; the result is as long as a vector,
    or that squared, whatever the number of rows."""

    def partial(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(matrix(batch.column(0)), batch.column(1).to_numpy())
        if np.ndim(total):
            values = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    sums = groups.select("vector", "weight").mapInArrow(partial, f"at bigint, value {kind}").groupBy("at")
    exact = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "bigint" else F.sum("value")
    found = sums.agg(exact.alias("value")).orderBy("at").collect()
    return np.array([int(r["value"]) if kind == "bigint" else r["value"] for r in found], object if kind == "bigint" else float)


def covariance(groups: DataFrame, total: int, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Weighted covariance of vectors with mean ``base + rest``.  They are
    centred before they are multiplied, in two steps that lose no digits."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = (vectors - base) - rest
        return (centred * weights[:, None]).T @ centred

    flat = summed(groups, products, "double") / total
    return flat.reshape(len(base), len(base))


def whiten(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000, components: int = 32, weigh_copies: bool = True) -> Whitening:
    """Whiten the ``embedding`` of every row on its strongest components.

    Entries count in steps of ``1/scale``: each becomes the integer
    ``floor(scale * entry) + offset``, so equal vectors meet exactly and sums
    have no rounding.  The covariance is taken over distinct vectors, each
    weighted by its number of copies, or by one if ``weigh_copies`` is false.
    ``deviation`` sums ``(n * x - S) ** 2`` over the dimensions, where ``S`` is
    the sum of the ``n`` fitted vectors; it is exact.

    Rows whose vector is null, empty or holds null or non-finite entries are
    left out, and so are components without variance: a table of equal vectors
    has none.  Repeated rows return repeatedly.  No rows give no rows.  All
    vectors must have the same length, and entries times ``scale`` must fit 32 bits.
    """
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * scale) + offset).cast("long"))
    rows = vectors.filter(finite(F.col("embedding"))).select("vec_id", steps.alias("vector"))
    counted = rows.groupBy("vector").agg(F.count("*").alias("copies"))
    groups = stored(counted.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")))
    fitted = groups.agg(F.sum("weight")).first()[0] or 0
    if not fitted:
        empty = rows.select("vec_id", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
        return Whitening(empty, 0, [], 0.0)

    sums = summed(groups, lambda x, w: (x * w[:, None]).sum(axis=0), "bigint")
    base = sums // fitted
    over = sums - base * fitted
    start, rest = base.astype(np.int64), np.array([int(o) / fitted for o in over])
    values, axes = np.linalg.eigh(covariance(groups, fitted, start, rest))
    strong = [i for i in np.argsort(-values)[:components] if values[i] > NOISE * values.max()]
    project = axes[:, strong] / np.sqrt(values[strong])

    def whitened(batches):
        for batch in batches:
            if not len(batch):
                continue
            near = matrix(batch.column(0)) - start
            # Whole numbers: 64 bits where the sum of squares surely fits them.
            fits = len(start) * (float(np.abs(near).max() + 1) * fitted) ** 2 < 2**62
            apart = near * fitted - over.astype(np.int64) if fits else near.astype(object) * fitted - over
            deviation = (apart * apart).sum(axis=1)
            out = (near - rest) @ project
            lists = pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())
            exact = pa.array([int(d) for d in deviation], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists, exact], [*batch.schema.names[1:], "whitened", "deviation"])

    keyed = groups.select("vector", copy_key("vector").alias("key"), "copies", "weight")
    done = stored(keyed.mapInArrow(whitened, "key array<bigint>, copies bigint, weight bigint, whitened array<double>, deviation decimal(38,0)"))
    zeros = np.zeros(len(strong))
    spread = covariance(done.select(F.col("whitened").alias("vector"), "weight"), fitted, zeros, zeros) if strong else np.eye(0)
    joined = join_copies(rows.select("vec_id", copy_key("vector").alias("key")), done, "key", "copies")
    return Whitening(
        joined.select("vec_id", "whitened", "deviation"),
        fitted,
        [float(v) for v in values[strong] / values.sum()],
        float(np.abs(spread - np.eye(len(strong))).max(initial=0)),
    )
