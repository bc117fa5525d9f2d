"""Column names, table schemas, rule sets and fixed vocabularies of the layers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Key of every panel table: one row per report day and county.
KEY = ("report_date", "county_fips")
PARTITION_COLUMN = "report_month"

# Months that the staging and metric layers cover by default.
DEFAULT_FIRST_MONTH = _dt.date(2020, 1, 1)
DEFAULT_LAST_MONTH = _dt.date(2022, 7, 1)

# Raw layer keeps one partition per month in this span; other dates go to a
# catch-all partition whose report_month is null.
RAW_PARTITION_FIRST = _dt.date(2020, 1, 1)
RAW_PARTITION_LAST = _dt.date(2026, 12, 31)

# Feed CSV header -> canonical column, in the canonical order.
FEED_COLUMNS = {
    "REPORT_DATE": "report_date",
    "COUNTY_FIPS_NUMBER": "county_fips",
    "COUNTY_NAME": "county_name",
    "PROVINCE_STATE_NAME": "state_name",
    "PEOPLE_POSITIVE_NEW_CASES_COUNT": "positive_new_cases",
    "PEOPLE_POSITIVE_CASES_COUNT": "positive_total",
    "PEOPLE_DEATH_NEW_COUNT": "death_new_count",
    "PEOPLE_DEATH_COUNT": "death_total",
    "DATA_SOURCE_NAME": "data_source",
}
REQUIRED_HEADERS = tuple(FEED_COLUMNS)
COUNT_COLUMNS = ("positive_new_cases", "positive_total", "death_new_count", "death_total")
MEASURE_COLUMNS = COUNT_COLUMNS + ("data_source",)

# Cell texts that mean "no value" in a feed (matched exactly, case-sensitive).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "#N/A", "<NA>")

# Arrow shown for each trend direction on the hotspot table.
TREND_ARROWS = {"increasing": "⬆️", "decreasing": "⬇️", "stable": "➡️"}

# Staging string length limits (characters).
STAGING_LENGTHS = {"county_fips": 16, "county_name": 64, "state_name": 32, "data_source": 32}

# Default placeholder for a missing county or state name in staging.
UNKNOWN = "Unknown"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("positive_new_cases", T.IntegerType()),
        T.StructField("positive_total", T.IntegerType()),
        T.StructField("death_new_count", T.IntegerType()),
        T.StructField("death_total", T.IntegerType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("positive_new_cases", T.IntegerType()),
        T.StructField("positive_total", T.IntegerType()),
        T.StructField("death_new_count", T.IntegerType()),
        T.StructField("death_total", T.IntegerType()),
        T.StructField("case_fatality_rate", T.DecimalType(5, 2)),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("raw_ingested_at", T.TimestampNTZType()),
    ]
)

NATIONAL_SCHEMA = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("new_cases_total", T.LongType()),
        T.StructField("new_deaths_total", T.LongType()),
        T.StructField("cumulative_cases", T.LongType()),
        T.StructField("cumulative_deaths", T.LongType()),
        T.StructField("avg_case_fatality_rate", T.DecimalType(5, 2)),
        T.StructField("cases_7day_avg", T.DecimalType(10, 2)),
        T.StructField("deaths_7day_avg", T.DecimalType(10, 2)),
        T.StructField("cases_growth_rate", T.DecimalType(10, 2)),
        T.StructField("deaths_growth_rate", T.DecimalType(10, 2)),
        T.StructField("counties_reporting", T.IntegerType()),
        T.StructField("states_reporting", T.IntegerType()),
        T.StructField("data_quality_score", T.DecimalType(3, 2)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("cumulative_cases", T.LongType()),
        T.StructField("cumulative_deaths", T.LongType()),
        T.StructField("case_fatality_rate", T.DecimalType(5, 2)),
        T.StructField("cases_7day_avg", T.DecimalType(10, 2)),
        T.StructField("deaths_7day_avg", T.DecimalType(10, 2)),
        T.StructField("cases_rank", T.IntegerType()),
        T.StructField("deaths_rank", T.IntegerType()),
        T.StructField("counties_count", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

COUNTY_SCHEMA = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("new_cases", T.IntegerType()),
        T.StructField("new_deaths", T.IntegerType()),
        T.StructField("cumulative_cases", T.LongType()),
        T.StructField("cumulative_deaths", T.LongType()),
        T.StructField("case_fatality_rate", T.DecimalType(5, 2)),
        T.StructField("cases_7day_avg", T.DecimalType(10, 2)),
        T.StructField("trend_direction", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Layer tables: (layer, table) -> (schema, key columns, date column).
TABLES = {
    ("raw", "case_counts"): (RAW_SCHEMA, KEY, "report_date"),
    ("staging", "case_counts"): (STAGING_SCHEMA, KEY, "report_date"),
    ("analytics", "daily_national_metrics"): (NATIONAL_SCHEMA, ("metric_date",), "metric_date"),
    ("analytics", "state_metrics"): (STATE_SCHEMA, ("metric_date", "state_name"), "metric_date"),
    ("analytics", "county_metrics"): (COUNTY_SCHEMA, ("metric_date", "county_fips"), "metric_date"),
}

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("week_start_date", T.DateType()),
        T.StructField("days_reported", T.IntegerType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
        T.StructField("cases_growth_rate", T.DecimalType(14, 2)),
        T.StructField("deaths_growth_rate", T.DecimalType(14, 2)),
        T.StructField("top_state", T.StringType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("broken_rules", T.ArrayType(T.StringType())),
        T.StructField("case_fatality_rate", T.DecimalType(14, 2)),
    ]
)

RATE_SPREAD_SCHEMA = T.StructType(
    [T.StructField("report_date", T.DateType())]
    + [T.StructField(c, T.DecimalType(12, 4)) for c in ("least", "q1", "median", "q3", "greatest")]
)

COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("state_name", T.StringType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("days", T.IntegerType()),
    ]
)

RECENT_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("county_fips", T.StringType()),
        T.StructField("positive_new_cases", T.IntegerType()),
    ]
)


def _wider(schema: T.StructType) -> T.StructType:
    """The schema with more digits for averages and growth rates."""
    narrow, wide = T.DecimalType(10, 2), T.DecimalType(20, 2)
    return T.StructType([T.StructField(f.name, wide if f.dataType == narrow else f.dataType) for f in schema])


# Everything a store can hold: the declared tables, the weekly summary, the
# rows that staging rules set aside, metrics whose windows cross months, and
# figures kept for later questions.
STORED_TABLES = TABLES | {
    ("staging", "case_counts_rejects"): (REJECTS_SCHEMA, KEY, "report_date"),
    ("staging", "recent_counts"): (RECENT_SCHEMA, KEY, "report_date"),
    ("analytics", "national_metrics_continuous"): (_wider(NATIONAL_SCHEMA), ("metric_date",), "metric_date"),
    ("analytics", "state_metrics_continuous"): (_wider(STATE_SCHEMA), ("metric_date", "state_name"), "metric_date"),
    ("analytics", "county_metrics_continuous"): (COUNTY_SCHEMA, ("metric_date", "county_fips"), "metric_date"),
    ("analytics", "daily_rate_spread"): (RATE_SPREAD_SCHEMA, ("report_date",), "report_date"),
    ("analytics", "daily_coverage"): (COVERAGE_SCHEMA, ("county_fips", "state_name"), PARTITION_COLUMN),
    ("analytics", "weekly_summary"): (WEEKLY_SCHEMA, ("week_start_date",), "week_start_date"),
}
