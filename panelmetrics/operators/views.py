"""Dashboard queries over the metric tables, as lazy DataFrames.

Each view is a function of metric tables and parameters.  "Latest date"
views use an uncorrelated scalar subquery for the table's greatest date, so
they scan only the matching rows instead of collecting anything to the
driver.  Limits always carry a total order (state name or county id breaks
ties) so results are deterministic.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X
from panelmetrics.operators.clean import date_range_slice

# Fallback range of the date picker when the national table is empty.
EMPTY_TABLE_START = _dt.date(2020, 1, 1)

SERIES_COLUMNS = [
    "metric_date", "new_cases_total", "new_deaths_total", "cumulative_cases",
    "cumulative_deaths", "cases_7day_avg", "deaths_7day_avg", "cases_growth_rate",
    "avg_case_fatality_rate", "data_quality_score", "counties_reporting", "states_reporting",
]
STATE_SERIES_COLUMNS = [
    "metric_date", "state_name", "new_cases", "new_deaths", "cumulative_cases",
    "cumulative_deaths", "case_fatality_rate", "cases_7day_avg", "cases_rank",
]
HOTSPOT_COLUMNS = [
    "county_fips", "county_name", "state_name", "new_cases", "cumulative_cases",
    "cumulative_deaths", "case_fatality_rate", "cases_7day_avg", "trend_direction",
]


def latest_snapshot(df: DataFrame, date_col: str = "metric_date") -> DataFrame:
    """Rows at the table's greatest date (a scalar subquery, run once).

    On a month-partitioned table the latest month is found first from the
    partition column, and the date search and the rows read stay inside
    that month's partition (plus a catch-all partition, whose month is
    null, if the table has one).
    """
    if S.PARTITION_COLUMN in df.columns:
        month = F.col(S.PARTITION_COLUMN)
        latest_month = df.select(F.max(S.PARTITION_COLUMN)).scalar()
        df = df.where((month == latest_month) | month.isNull())
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def date_bounds(national: DataFrame) -> DataFrame:
    """Least and greatest metric date; 2020-01-01 and today for an empty table."""
    return national.agg(
        F.coalesce(F.min("metric_date"), F.lit(EMPTY_TABLE_START)).alias("min_date"),
        F.coalesce(F.max("metric_date"), F.current_date()).alias("max_date"),
    )


def _last_in_range(national: DataFrame, start, end) -> DataFrame:
    return date_range_slice(national, start, end).orderBy(F.desc("metric_date")).limit(1)


def overview_kpis(national: DataFrame, start, end) -> DataFrame:
    """National new cases, new deaths and quality score on the last date in range."""
    return _last_in_range(national, start, end).select(
        "metric_date", "new_cases_total", "new_deaths_total", "data_quality_score"
    )


def states_in_range(states: DataFrame, start, end) -> DataFrame:
    """Distinct state names with state rows in the range."""
    return date_range_slice(states, start, end).agg(
        F.count_distinct("state_name").alias("state_count")
    )


def counties_in_range(counties: DataFrame, start, end) -> DataFrame:
    """Distinct county *names* in the range: namesakes count once."""
    return date_range_slice(counties, start, end).agg(
        F.count_distinct("county_name").alias("county_count")
    )


def top_states_latest(states: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-ranked states on the state table's latest date."""
    return (
        latest_snapshot(states)
        .orderBy("cases_rank", "state_name")
        .limit(n)
        .select("state_name", "new_cases", "cases_rank")
    )


def top_counties_latest(counties: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` counties with the highest 7-row average on the latest date."""
    return (
        latest_snapshot(counties)
        .orderBy(F.desc("cases_7day_avg"), "county_fips")
        .limit(n)
        .select("county_fips", "county_name", "new_cases", "cases_7day_avg")
    )


def trailing_days(national: DataFrame, days: int = 30) -> DataFrame:
    """National new cases and 7-row average from the greatest date minus
    ``days`` on (so up to ``days + 1`` dates), whatever range is chosen."""
    latest = national.select(F.max("metric_date")).scalar()
    since = F.date_sub(latest, days)
    rows = national.where(F.col("metric_date") >= since)
    if S.PARTITION_COLUMN in national.columns:
        rows = rows.where(F.col(S.PARTITION_COLUMN) >= F.trunc(since, "month"))
    return (
        rows
        .select("metric_date", "new_cases_total", "cases_7day_avg")
        .orderBy("metric_date")
    )


def national_series(national: DataFrame, start, end) -> DataFrame:
    """The national series in range, with the growth colour band."""
    return (
        date_range_slice(national, start, end)
        .select(*SERIES_COLUMNS, X.growth_band(F.col("cases_growth_rate")).alias("growth_band"))
        .orderBy("metric_date")
    )


def national_kpis(series: DataFrame) -> DataFrame:
    """Key figures from the last row of a national series (no row if empty)."""
    return series.orderBy(F.desc("metric_date")).limit(1).select(
        "metric_date", "new_cases_total", "new_deaths_total", "cases_growth_rate",
        "avg_case_fatality_rate", "data_quality_score",
    )


def state_list(states: DataFrame) -> DataFrame:
    """Sorted distinct state names (binary order, i.e. code points)."""
    return states.select("state_name").distinct().orderBy("state_name")


def filter_states(states: DataFrame, names) -> DataFrame:
    """State rows of the chosen names; names match exactly."""
    return states.where(F.col("state_name").isin(list(names)))


def default_top_states(states: DataFrame, n: int = 10) -> DataFrame:
    """State rows (all dates) of the ``n`` best-ranked states on the latest date.

    The selection has at most ``n`` rows, so it is broadcast into a semi join.
    """
    top = top_states_latest(states, n).select("state_name")
    return states.join(F.broadcast(top), "state_name", "left_semi")


def state_series(states: DataFrame, start, end, names=None, n_default: int = 10) -> DataFrame:
    """The selection: state rows in range for ``names``, or for the default
    top ``n_default`` states when no names are given; by date then rank."""
    chosen = default_top_states(states, n_default) if names is None else filter_states(states, names)
    return (
        date_range_slice(chosen, start, end)
        .select(*STATE_SERIES_COLUMNS)
        .orderBy("metric_date", "cases_rank", "state_name")
    )


def selection_ranking(selection: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` of the selection by national rank on its own latest date."""
    return (
        latest_snapshot(selection)
        .orderBy("cases_rank", "state_name")
        .limit(n)
        .select("state_name", "new_cases", "cases_rank")
    )


def cfr_distribution(selection: DataFrame) -> DataFrame:
    """Box-plot statistics of CFR on the selection's latest date.

    Quartiles are exact and linearly interpolated at position (n - 1) × p.
    """
    rate = F.col("case_fatality_rate").cast("double")
    return latest_snapshot(selection).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(rate).alias("min_rate"),
        F.percentile(rate, F.lit(0.25)).alias("q1"),
        F.percentile(rate, F.lit(0.5)).alias("median"),
        F.percentile(rate, F.lit(0.75)).alias("q3"),
        F.max(rate).alias("max_rate"),
    )


def pivot_by_state(selection: DataFrame, value: str, states) -> DataFrame:
    """Date × state matrix of ``value``; missing cells become 0.

    The state list is passed in (it is the user's selection, at most a few
    dozen names), so Spark does not have to discover pivot values.
    """
    return (
        selection.groupBy("metric_date")
        .pivot("state_name", list(states))
        .agg(F.first(value))
        .fillna(0)
        .orderBy("metric_date")
    )


def cases_heatmap(selection: DataFrame, dates) -> DataFrame:
    """State × date matrix of new cases; missing cells stay null."""
    return (
        selection.groupBy("state_name")
        .pivot("metric_date", list(dates))
        .agg(F.first("new_cases"))
        .orderBy("state_name")
    )


def county_hotspots(counties: DataFrame, trend: str | None = None, n: int = 20) -> DataFrame:
    """Top ``n`` (10 to 100) counties by new cases on the latest date, with
    an optional trend filter (lower-cased, then matched exactly)."""
    if not 10 <= n <= 100:
        raise ValueError("n must be between 10 and 100")
    rows = latest_snapshot(counties)
    if trend is not None:
        rows = rows.where(F.col("trend_direction") == F.lower(F.lit(trend)))
    return (
        rows.orderBy(F.desc("new_cases"), "county_fips")
        .limit(n)
        .select(*HOTSPOT_COLUMNS, X.trend_arrow(F.col("trend_direction")).alias("trend_arrow"))
    )


def hotspot_detail(hotspots: DataFrame) -> DataFrame:
    """The hotspot table's retitled columns."""
    return hotspots.select(
        F.col("county_name").alias("County"),
        F.col("state_name").alias("State"),
        F.col("new_cases").alias("New Cases"),
        F.col("cases_7day_avg").alias("7-Day Avg"),
        F.col("trend_arrow").alias("Trend"),
        F.col("case_fatality_rate").alias("CFR %"),
        F.col("cumulative_cases").alias("Total Cases"),
        F.col("cumulative_deaths").alias("Total Deaths"),
    )


def hotspot_summary(hotspots: DataFrame) -> DataFrame:
    """Counties shown, rising and falling counts, and their mean CFR."""
    cnt = F.count(F.lit(1))
    return hotspots.agg(
        cnt.alias("county_count"),
        F.count_if(F.col("trend_direction") == "increasing").alias("increasing"),
        F.count_if(F.col("trend_direction") == "decreasing").alias("decreasing"),
        (F.sum(X.hundredths(F.col("case_fatality_rate"))).cast("double")
         / (F.count("case_fatality_rate") * 100)).alias("avg_case_fatality_rate"),
    )


def hotspots_by_state(hotspots: DataFrame, n: int = 10, order: str = "name") -> DataFrame:
    """Hotspot counties per state; the first ``n`` states by name (or by count)."""
    counts = hotspots.groupBy("state_name").agg(F.count(F.lit(1)).alias("county_count"))
    if order == "name":
        ordered = counts.orderBy("state_name")
    elif order == "count":
        ordered = counts.orderBy(F.desc("county_count"), "state_name")
    else:
        raise ValueError("order must be 'name' or 'count'")
    return ordered.limit(n)


def trend_distribution(hotspots: DataFrame) -> DataFrame:
    """Rows per trend direction, most frequent first."""
    return (
        hotspots.groupBy("trend_direction")
        .agg(F.count(F.lit(1)).alias("county_count"))
        .orderBy(F.desc("county_count"), "trend_direction")
    )


TABLE_DESCRIPTIONS = {
    "daily_national_metrics": "Daily national-level aggregates",
    "state_metrics": "State-level daily metrics with rankings",
    "county_metrics": "Top 100 counties per day with trends",
}


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Latest metric date and row count of each metric table, one row each."""
    parts = [
        df.agg(F.max("metric_date").alias("latest_date"), F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("table_name"),
            F.lit(TABLE_DESCRIPTIONS.get(name, name)).alias("description"),
            "latest_date",
            "row_count",
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

