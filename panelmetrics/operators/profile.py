"""Column and key profiling of a feed, as Spark jobs over the whole input.

Distinct counts use two-level aggregation (group by value first, then count
the groups), so no task ever holds a column's full set of values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics.functions import exprs as X

# Candidate composite keys of a feed, in reporting order.
CANDIDATE_KEYS = (
    ("report_date", "county_fips"),
    ("report_date", "state_name"),
    ("report_date", "county_name", "state_name"),
    ("report_date", "county_fips", "state_name"),
)


def profile_sample(lines: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """The first ``n`` lines in ``order``; ``n`` of None or 0 means all lines."""
    if not n:
        return lines
    return lines.orderBy(*order).limit(n)


def column_profile(df: DataFrame, columns) -> DataFrame:
    """Per column: null cells, null percent, distinct non-null values and
    whether it has no nulls.  Values compare exactly as their text."""
    columns = list(columns)
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ])
        ).alias("_c")
    ).select("_c.*")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
    )
    return per_col.select(
        "column_name",
        F.col("null_count").cast("long"),
        X.ratio(F.col("null_count") * 100, F.col("_rows"), precision=5).alias("null_pct"),
        F.col("distinct_count").cast("long"),
        (F.col("null_count") == 0).alias("no_nulls"),
    )


def composite_key_check(df: DataFrame, candidates=CANDIDATE_KEYS) -> DataFrame:
    """Nulls, distinct combinations and duplicates of each candidate key, with
    a verdict: 'key', 'key_if_nulls_dropped' or 'not_key'.

    Distinct combinations count a null as a value; duplicates are counted
    among rows with no null part.  Candidates whose columns are absent are
    skipped.
    """
    parts = []
    for cand in candidates:
        if not all(c in df.columns for c in cand):
            continue
        any_null = F.lit(False)
        for c in cand:
            any_null = any_null | F.col(c).isNull()
        combos = df.groupBy(*cand).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
        stats = combos.agg(
            F.sum("_n").alias("_rows"),
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("rows_with_null"),
            F.count(F.lit(1)).alias("distinct_combinations"),
            F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n"))), F.lit(0)).alias("_complete"),
            F.count_if(~F.col("_null")).alias("_complete_distinct"),
        )
        parts.append(
            stats.select(
                F.lit(" + ".join(cand)).alias("key_name"),
                F.col("rows_with_null").cast("long"),
                X.ratio(F.col("rows_with_null") * 100, F.col("_rows"), precision=5).alias("null_pct"),
                F.col("distinct_combinations").cast("long"),
                (F.col("_complete") - F.col("_complete_distinct")).cast("long").alias("duplicates"),
            ).withColumn(
                "verdict",
                F.when((F.col("rows_with_null") == 0) & (F.col("duplicates") == 0), "key")
                .when(F.col("duplicates") == 0, "key_if_nulls_dropped")
                .otherwise("not_key"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_recommendation(df: DataFrame, key=("report_date", "county_fips")) -> DataFrame:
    """Rows, and rows and percent lost by dropping rows with a null key part."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("rows_dropped")
    ).select(
        "rows",
        "rows_dropped",
        X.ratio(F.col("rows_dropped") * 100, F.col("rows"), precision=5).alias("pct_dropped"),
    )
