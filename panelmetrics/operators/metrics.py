"""Staging -> national, state and county metric rows.

Windows count rows, not days, and by default restart every calendar month
(``window_scope='month'``), because each monthly run only sees its month.
``window_scope='continuous'`` lets them run over the whole history.

Scale notes.  National and state rollups are plain ``groupBy`` aggregates, so
Spark pre-aggregates on the map side and a state holding a third of all rows
costs no more than any other.  The time windows then run over one row per
(date, state) or per (date, county) and are partitioned by entity (and
month), never by date alone.  The county top-k per date is a ``rank`` filter
that Spark plans as a ``WindowGroupLimit``: every map task forwards only its
own top k per date, so the final per-date sort sees a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X

#: Digits of the averages and growth rates of national and state sums, by
#: window scope.
SCOPES = {"month": 10, "continuous": 20}


def _check_scope(window_scope: str) -> None:
    if window_scope not in SCOPES:
        raise ValueError(f"window_scope must be one of {tuple(SCOPES)}")


def _time_window(window_scope: str, *entity: str, order: str = "metric_date"):
    _check_scope(window_scope)
    keys = list(entity)
    if window_scope == "month":
        keys = [S.PARTITION_COLUMN] + keys
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def _now(now: Column | None) -> Column:
    return (now if now is not None else F.localtimestamp()).cast("timestamp_ntz")


def _window_stats(df: DataFrame, w, means=(), growths=(), trends=()) -> DataFrame:
    """Add raw window aggregates (sums, counts, previous values) as columns.

    Each frame aggregate is computed once here; :func:`seven_row_mean`,
    :func:`growth_rate` and :func:`trend_direction` turn them into rounded
    means, growth rates and trend labels in a plain projection.
    """
    last7, recent, base = w.rowsBetween(-6, 0), w.rowsBetween(-2, 0), w.rowsBetween(-6, -3)
    cols = []
    for v in means:
        cols += [F.sum(v).over(last7).alias(f"_s7_{v}"), F.count(v).over(last7).alias(f"_c7_{v}")]
    for v in growths:
        cols.append(F.lag(v, 1).over(w).alias(f"_prev_{v}"))
    for v in trends:
        cols += [
            F.sum(v).over(recent).alias(f"_s3_{v}"),
            F.count(v).over(recent).alias(f"_c3_{v}"),
            F.sum(v).over(base).alias(f"_sb_{v}"),
            F.count(v).over(base).alias(f"_cb_{v}"),
        ]
    return df.select("*", *cols)


def seven_row_mean(v: str, precision: int = 10) -> Column:
    """Exact mean of ``v`` over this row and up to six before, 2 places."""
    return X.ratio(F.col(f"_s7_{v}"), F.col(f"_c7_{v}"), precision)


def growth_rate(v: str, precision: int = 10) -> Column:
    """Percent change from the previous row; 0 when there is none or it is <= 0."""
    prev = F.col(f"_prev_{v}")
    return F.when(prev > 0, X.ratio((F.col(v) - prev) * 100, prev, precision)).otherwise(
        F.lit(0).cast(f"decimal({precision},2)")
    )


def trend_direction(v: str) -> Column:
    """'increasing' / 'decreasing' / 'stable' from the mean of this row and the
    two before against the mean of the rows three to six before.

    Means are compared unrounded by cross-multiplying sums and counts; with
    no earlier rows the trend is 'stable'.
    """
    s1, c1 = F.col(f"_s3_{v}").cast("long"), F.col(f"_c3_{v}")
    s2, c2 = F.col(f"_sb_{v}").cast("long"), F.col(f"_cb_{v}")
    lhs, rhs = s1 * c2, s2 * c1
    return (
        F.when(F.coalesce(c2, F.lit(0)) == 0, F.lit("stable"))
        .when(lhs > rhs, F.lit("increasing"))
        .when(lhs < rhs, F.lit("decreasing"))
        .otherwise(F.lit("stable"))
    )


# ---------------------------------------------------------------- national


def national_totals(staging: DataFrame, exclude_anomalies: bool = False) -> DataFrame:
    """One row per report date: the four sums, mean CFR, coverage and the
    quality score (share of rows not anomalous, always over all rows).

    Keys are unique in staging, so counting rows counts distinct counties and
    only the state count needs a distinct aggregate.
    """
    ok = ~F.col("is_anomaly") if exclude_anomalies else F.lit(True)

    def keep(c: str) -> Column:
        return F.when(ok, F.col(c))

    def total(c: str) -> Column:
        return F.coalesce(F.sum(keep(c).cast("long")), F.lit(0)).cast("long")

    rows = F.count(F.lit(1))
    good = F.count_if(~F.col("is_anomaly"))
    kept = F.count_if(ok)
    cfr = X.mean_of_rates(keep("case_fatality_rate"))
    if exclude_anomalies:
        cfr = F.coalesce(cfr, F.lit(0).cast("decimal(5,2)"))
    return staging.groupBy(F.col("report_date").alias("metric_date")).agg(
        total("positive_new_cases").alias("new_cases_total"),
        total("death_new_count").alias("new_deaths_total"),
        total("positive_total").alias("cumulative_cases"),
        total("death_total").alias("cumulative_deaths"),
        cfr.alias("avg_case_fatality_rate"),
        kept.cast("int").alias("counties_reporting"),
        F.count_distinct(keep("state_name")).cast("int").alias("states_reporting"),
        X.ratio(good, rows, precision=3).alias("data_quality_score"),
    )


def daily_national_metrics(
    staging: DataFrame,
    window_scope: str = "month",
    exclude_anomalies: bool = False,
    now: Column | None = None,
) -> DataFrame:
    """National metric rows: totals plus 7-row averages and growth rates."""
    return national_windows(national_totals(staging, exclude_anomalies), window_scope, now)


def national_windows(totals: DataFrame, window_scope: str = "month", now: Column | None = None) -> DataFrame:
    """Add averages and growth rates to daily national totals."""
    daily = totals.withColumn(S.PARTITION_COLUMN, X.month_start(F.col("metric_date")))
    w = _time_window(window_scope)
    digits = SCOPES[window_scope]
    stats = _window_stats(daily, w, means=("new_cases_total", "new_deaths_total"),
                          growths=("new_cases_total", "new_deaths_total"))
    out = stats.select(
        "metric_date",
        "new_cases_total",
        "new_deaths_total",
        "cumulative_cases",
        "cumulative_deaths",
        "avg_case_fatality_rate",
        seven_row_mean("new_cases_total", digits).alias("cases_7day_avg"),
        seven_row_mean("new_deaths_total", digits).alias("deaths_7day_avg"),
        growth_rate("new_cases_total", digits).alias("cases_growth_rate"),
        growth_rate("new_deaths_total", digits).alias("deaths_growth_rate"),
        "counties_reporting",
        "states_reporting",
        "data_quality_score",
        _now(now).alias("created_at"),
        S.PARTITION_COLUMN,
    )
    return out


# ------------------------------------------------------------------- state


def state_totals(staging: DataFrame) -> DataFrame:
    """One row per (report date, state): sums, mean CFR and county count."""
    return staging.groupBy(
        F.col("report_date").alias("metric_date"), F.col("state_name")
    ).agg(
        F.sum(F.col("positive_new_cases").cast("long")).alias("new_cases"),
        F.sum(F.col("death_new_count").cast("long")).alias("new_deaths"),
        F.sum(F.col("positive_total").cast("long")).alias("cumulative_cases"),
        F.sum(F.col("death_total").cast("long")).alias("cumulative_deaths"),
        X.mean_of_rates(F.col("case_fatality_rate")).alias("case_fatality_rate"),
        F.count(F.lit(1)).cast("int").alias("counties_count"),
    )


def state_metrics(
    staging: DataFrame, window_scope: str = "month", now: Column | None = None
) -> DataFrame:
    """State metric rows: totals, 7-row averages per state, and ranks of new
    cases and new deaths among the date's states (ties share, gaps follow)."""
    return state_windows(state_totals(staging), window_scope, now)


def state_windows(totals: DataFrame, window_scope: str = "month", now: Column | None = None) -> DataFrame:
    """Add averages and ranks to daily state totals."""
    daily = totals.withColumn(S.PARTITION_COLUMN, X.month_start(F.col("metric_date")))
    w = _time_window(window_scope, "state_name")
    digits = SCOPES[window_scope]
    by_date = Window.partitionBy("metric_date")
    stats = _window_stats(daily, w, means=("new_cases", "new_deaths"))
    return stats.select(
        "metric_date",
        "state_name",
        "new_cases",
        "new_deaths",
        "cumulative_cases",
        "cumulative_deaths",
        "case_fatality_rate",
        seven_row_mean("new_cases", digits).alias("cases_7day_avg"),
        seven_row_mean("new_deaths", digits).alias("deaths_7day_avg"),
        F.rank().over(by_date.orderBy(F.desc("new_cases"))).cast("int").alias("cases_rank"),
        F.rank().over(by_date.orderBy(F.desc("new_deaths"))).cast("int").alias("deaths_rank"),
        "counties_count",
        _now(now).alias("created_at"),
        S.PARTITION_COLUMN,
    )


# ------------------------------------------------------------------ county


def county_windows(staging: DataFrame, window_scope: str = "month", *kept: str) -> DataFrame:
    """Every staged county row with its 7-row average and trend direction, and
    the columns ``kept`` as they are."""
    w = _time_window(window_scope, "county_fips", order="report_date")
    v = "positive_new_cases"
    stats = _window_stats(staging, w, means=(v,), trends=(v,))
    return stats.select(
        F.col("report_date").alias("metric_date"),
        "state_name",
        "county_name",
        "county_fips",
        F.col("positive_new_cases").alias("new_cases"),
        F.col("death_new_count").alias("new_deaths"),
        F.col("positive_total").cast("long").alias("cumulative_cases"),
        F.col("death_total").cast("long").alias("cumulative_deaths"),
        "case_fatality_rate",
        seven_row_mean(v).alias("cases_7day_avg"),
        trend_direction(v).alias("trend_direction"),
        *kept,
    )


def top_per_date(df: DataFrame, k: int, value: str = "new_cases",
                 date_col: str = "metric_date") -> DataFrame:
    """Rows whose rank by ``value`` (highest first, ties sharing) is <= k.

    Every task first keeps its own top k of a date, so that only these and
    their ties are brought together.
    """
    w = Window.partitionBy(date_col).orderBy(F.desc(value))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k).drop("_rank")


#: What a county row shows besides the counts that windows read.
COUNTY_DETAILS = ("state_name", "county_name", "death_new_count", "positive_total", "death_total", "case_fatality_rate")


def mark_top(staging: DataFrame, k: int) -> DataFrame:
    """``staging`` with ``_top``, true for each date's top ``k`` counties by new
    cases, ties included.  All other rows only feed the windows, so they lose
    their details.

    The least count in a date's top tells its rows apart: one row per date."""
    count = F.coalesce("positive_new_cases", F.lit(-(2**31)))
    top = top_per_date(staging.select(F.col("report_date").alias("_date"), count.alias("_count")), k, "_count", "_date")
    least = top.groupBy("_date").agg(F.min("_count").alias("_least"))
    marked = staging.join(F.broadcast(least), F.col("report_date").eqNullSafe(F.col("_date"))).withColumn("_top", count >= F.col("_least"))
    others = [c for c in staging.columns if c not in COUNTY_DETAILS]
    return marked.select(*others, *(F.when(F.col("_top"), F.col(c)).alias(c) for c in COUNTY_DETAILS), "_top")


def county_metrics(
    staging: DataFrame, k: int = 100, window_scope: str = "month", now: Column | None = None
) -> DataFrame:
    """County metric rows: each date's top ``k`` counties by new cases, ties
    included, with windows over all rows of their series."""
    rows = county_windows(mark_top(staging, k), window_scope, "_top").where("_top").drop("_top")
    return rows.select(
        *[c for c in rows.columns],
        _now(now).alias("created_at"),
        X.month_start(F.col("metric_date")).alias(S.PARTITION_COLUMN),
    )
