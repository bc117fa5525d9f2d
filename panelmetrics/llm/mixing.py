"""Mix sources to target weights by fitting each source's word budget."""

from __future__ import annotations

from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics.llm.common import WORD, checkpoint

#: A source is repeated at most this often.
MAX_REPEATS = 3
#: Words of a budget left to the exact search after the proportional share.
SEARCH_WORDS = 4096
#: Equally long documents are ranked in slices, by so many leading bits of their draw.
SLICE_BITS = 6


def fit_counts(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their words sum up to
    ``budget``, or come as near below it as they can.

    Every size first gives its proportional share.  What remains is filled
    from the largest size down to a small rest, and a bounded knapsack finds
    that rest exactly: bit s of ``reach`` says that s words can be made up.
    """
    total = sum(s * n for s, n in zip(sizes, counts))
    if budget <= 0 or not total:
        return [0] * len(sizes)
    taken = [n * min(budget, total) // total for n in counts]
    rest = min(budget, total) - sum(s * k for s, k in zip(sizes, taken))
    order = sorted((i for i, s in enumerate(sizes) if s > 0), key=lambda i: -sizes[i])
    for i in order:
        more = min(counts[i] - taken[i], max(0, rest - SEARCH_WORDS) // sizes[i])
        taken[i] += more
        rest -= more * sizes[i]
    reach, within, steps = 1, (1 << (rest + 1)) - 1, []
    for i in reversed(order):
        spare, bundle = min(counts[i] - taken[i], rest // sizes[i]), 1
        while spare > 0 and not reach >> rest & 1:
            bundle = min(bundle, spare)
            steps.append((i, bundle, reach))
            reach |= reach << bundle * sizes[i] & within
            spare, bundle = spare - bundle, bundle * 2
    at = reach.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * sizes[i]
    return taken


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target`` in words.

    Sources, by code point with null last, weigh 1, 2, 3, repeating, and share
    the words of all documents by weight.  A target stops at ``MAX_REPEATS``
    times its source's words; the excess is shared anew among the others.  The
    level all open sources reach per unit of weight is the greatest one found
    when they are capped in the order in which they fill up.  The windows span
    one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = per_source.withColumn("weight", (numbered - 1) % 3 + 1).withColumn("cap", F.col("source_size") * MAX_REPEATS)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    levelled = weighed.withColumn("level", (F.sum("source_size").over(every) - filled) / open_weight)
    level = F.max("level").over(every)
    return levelled.select("source", "source_size", F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))


def same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Equal keys, where null equals null."""
    return reduce(and_, (left[k].eqNullSafe(right[k]) for k in keys))


def word_count() -> Column:
    """Words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_to_weights(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``repeats``
    and ``source`` for each row of ``docs``.

    ``size`` counts words (null text: 0).  A source's documents are all taken
    as often as its target holds it whole; the rest of the target is fitted by
    the number of documents of each exact length, and a seeded hash says which
    of the equally long ones are taken once more.  Empty documents take
    nothing; repeated rows are separate documents; no rows give no rows.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size"), order.alias("draw")))
    sizes = sizes.withColumn("slice", F.shiftrightunsigned("draw", 64 - SLICE_BITS))
    slices = checkpoint(sizes.groupBy("source", "size", "slice").agg(F.count("*").alias("n")))
    targets = checkpoint(source_targets(slices.select("source", (F.col("size") * F.col("n")).alias("size"))))

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn("budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        chosen = fit_counts(rows["size"].tolist(), rows["n"].tolist(), int(rows["budget"].iloc[0]))
        return rows[["source", "size"]].assign(extra=chosen)

    lengths = slices.groupBy("source", "size").agg(F.sum("n").alias("n"))
    asked = lengths.join(budgets.select("source", "budget"), same(lengths, budgets, "source")).select(lengths["source"], "size", "n", "budget")
    extra = asked.groupBy("source").applyInPandas(fitted, "source string, size bigint, extra bigint")

    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")) - F.col("n")
    ranked = slices.withColumn("before", before)
    quotas = ranked.join(extra, same(ranked, extra, "source", "size")).select(
        ranked["source"], ranked["size"], "slice", (F.col("extra") - F.col("before")).alias("quota")
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id"))
    placed = sizes.withColumn("place", place)
    drawn = placed.join(quotas, same(placed, quotas, "source", "size", "slice")).select(
        "doc_id", placed["source"], placed["size"], (F.col("place") <= F.col("quota")).cast("long").alias("once_more")
    )
    repeats = F.when(F.col("size") > 0, F.col("whole") + F.col("once_more")).otherwise(0).cast("long")
    return drawn.join(budgets, same(drawn, budgets, "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repeats).alias("taken"), repeats.alias("repeats"), drawn["source"]
    )


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` with its ``text`` and the columns of
    :func:`mix_to_weights`; ``repeats`` says how often the mix holds it.

    Rows with the same doc_id, source and size can't be told apart by these, so
    they all get the least of their repeats.
    """
    mixed = mix_to_weights(docs, seed)
    keys = {name: F.col(name).alias(f"_{name}") for name in ("doc_id", "source", "size")}
    shares = mixed.groupBy(*keys.values()).agg(*(F.min(c).alias(c) for c in ("source_size", "target", "taken", "repeats")))
    texts = docs.select("doc_id", "source", word_count().alias("size"), "text")
    return texts.join(shares, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))).select(*mixed.columns, "text")
