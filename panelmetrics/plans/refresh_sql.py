"""Reference SQL (DuckDB dialect) for the layer jobs whose results are row
counts: raw partitions, a backfill and a one-month metric run."""

from __future__ import annotations

from panelmetrics.operators.metrics_sql import (
    COUNTY_CTE,
    NATIONAL_CTE,
    STAGING_CTE,
    STATE_CTE,
    _with,
)

RAW_PARTITION_COUNTS_SQL = """
SELECT CASE WHEN report_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN CAST(date_trunc('month', report_date) AS DATE) END AS report_month,
  count(*) AS row_count
FROM raw_counts GROUP BY 1"""

BACKFILL_MONTHS_SQL = _with(STAGING_CTE, NATIONAL_CTE, STATE_CTE, COUNTY_CTE) + """
SELECT 'staging' AS table_name, report_month, count(*) AS row_count FROM staging GROUP BY 2
UNION ALL
SELECT 'daily_national_metrics', CAST(date_trunc('month', metric_date) AS DATE), count(*)
FROM national GROUP BY 2
UNION ALL
SELECT 'state_metrics', CAST(date_trunc('month', metric_date) AS DATE), count(*)
FROM states GROUP BY 2
UNION ALL
SELECT 'county_metrics', CAST(date_trunc('month', metric_date) AS DATE), count(*)
FROM counties GROUP BY 2"""

METRICS_FOR_MONTH_SQL = _with(STAGING_CTE, NATIONAL_CTE, STATE_CTE, COUNTY_CTE) + """
SELECT 'daily_national_metrics' AS table_name, metric_date, count(*) AS row_count
FROM national WHERE metric_date >= DATE '2021-03-01' AND metric_date < DATE '2021-04-01'
GROUP BY 2
UNION ALL
SELECT 'state_metrics', metric_date, count(*) FROM states
WHERE metric_date >= DATE '2021-03-01' AND metric_date < DATE '2021-04-01' GROUP BY 2
UNION ALL
SELECT 'county_metrics', metric_date, count(*) FROM counties
WHERE metric_date >= DATE '2021-03-01' AND metric_date < DATE '2021-04-01' GROUP BY 2"""
