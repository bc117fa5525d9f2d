"""Reference SQL (DuckDB dialect) for the jobs over whole histories."""

from __future__ import annotations

from panelmetrics.operators.metrics_sql import COUNTY_CTE, STAGING_CTE, STATE_CTE, _with

CORRECTED_CASE_SERIES_SQL = """
WITH readings AS (
  SELECT report_date, county_fips, positive_total AS total FROM raw_counts
  WHERE report_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-31' AND positive_total > 0
    AND NOT coalesce(death_total < 0 OR positive_total < death_total OR 2 * death_total > positive_total, false)),
corrected AS (
  SELECT r.report_date, r.county_fips, r.total,
    (SELECT min(x.total) FROM readings x WHERE x.county_fips = r.county_fips AND x.report_date >= r.report_date) AS corrected_total
  FROM readings r)
SELECT report_date, county_fips, corrected_total,
  corrected_total - coalesce(lag(corrected_total) OVER (PARTITION BY county_fips ORDER BY report_date), 0) AS new_cases,
  total - corrected_total AS correction
FROM corrected"""

HOTSPOT_EPISODES_SQL = _with(STAGING_CTE, COUNTY_CTE) + """,
starts AS (
  SELECT c.county_fips, c.metric_date FROM counties c WHERE NOT EXISTS (
    SELECT 1 FROM counties p WHERE p.county_fips = c.county_fips AND p.metric_date < c.metric_date AND p.metric_date >= c.metric_date - 7)),
placed AS (
  SELECT c.*, (SELECT max(s.metric_date) FROM starts s WHERE s.county_fips = c.county_fips AND s.metric_date <= c.metric_date) AS start_date
  FROM counties c)
SELECT county_fips, start_date, max(metric_date) AS end_date, count(*) AS days_listed, sum(new_cases) AS new_cases,
  max(new_cases) AS peak_new_cases, arg_min(metric_date, (-new_cases, metric_date)) AS peak_date,
  count(*) FILTER (trend_direction = 'increasing') AS rising_days,
  (SELECT max(metric_date) FROM counties) - max(metric_date) < 7 AS ongoing
FROM placed GROUP BY county_fips, start_date"""

FATALITY_RATE_OUTLIERS_SQL = _with(STAGING_CTE) + """,
boxes AS (
  SELECT report_date, quantile_cont(CAST(case_fatality_rate * 400 AS BIGINT)::DOUBLE, 0.25) AS q1,
    quantile_cont(CAST(case_fatality_rate * 400 AS BIGINT)::DOUBLE, 0.75) AS q3
  FROM staging GROUP BY report_date),
placed AS (
  SELECT s.county_fips, s.report_date,
    CASE WHEN CAST(case_fatality_rate * 400 AS BIGINT) > q3 + 1.5 * (q3 - q1) THEN 'high'
         WHEN CAST(case_fatality_rate * 400 AS BIGINT) < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'inside' END AS position
  FROM staging s JOIN boxes b ON s.report_date = b.report_date)
SELECT county_fips, count(*) AS days_reported, count(*) FILTER (position = 'high') AS days_high,
  count(*) FILTER (position = 'low') AS days_low, max(report_date) AS last_date, arg_max(position, report_date) AS last_position
FROM placed GROUP BY county_fips"""

REPORTING_COVERAGE_BY_PERIOD_SQL = _with(STAGING_CTE) + """,
periods AS (
  SELECT unnest(['month', 'quarter', 'year', 'all']) AS period_type)
SELECT period_type,
  CASE period_type WHEN 'all' THEN (SELECT min(report_date) FROM staging) ELSE CAST(date_trunc(
    CASE period_type WHEN 'all' THEN 'year' ELSE period_type END, report_date) AS DATE) END AS period_start,
  count(DISTINCT county_fips) AS counties_reporting, count(DISTINCT state_name) AS states_reporting
FROM staging, periods GROUP BY 1, 2"""

#: Over the raw table after the feed.
CONTINUOUS_STATE_METRICS_SQL = _with(STAGING_CTE, STATE_CTE.replace("PARTITION BY m, state_name", "PARTITION BY state_name")) + """
SELECT * FROM states"""
