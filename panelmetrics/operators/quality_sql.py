"""Reference SQL (DuckDB dialect) for the staging checks, reconciliations and
the quarantine, with their default months (2020-01 to 2022-07)."""

from __future__ import annotations

from panelmetrics.operators.metrics_sql import NATIONAL_CTE, STAGING_CTE, STATE_CTE, _with

_MONTHS = """months AS (
  SELECT CAST(m AS DATE) AS report_month
  FROM range(DATE '2020-01-01', DATE '2022-08-01', INTERVAL 1 MONTH) t(m)
)"""

STAGING_MONTH_STATS_SQL = _with(STAGING_CTE, _MONTHS) + """,
per AS (
  SELECT report_month, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS a,
    CAST(sum(rate_h) AS BIGINT) AS rs,
    CAST(sum(positive_new_cases) AS BIGINT) AS nc, CAST(sum(death_new_count) AS BIGINT) AS nd
  FROM staging GROUP BY report_month
)
SELECT m.report_month, CAST(coalesce(n, 0) AS BIGINT) AS row_count,
  CAST(coalesce(a, 0) AS BIGINT) AS anomaly_count,
  CAST(coalesce((sign(rs) * ((2 * abs(rs) + n) // (2 * n))) / 100.0, 0) AS DECIMAL(5,2))
    AS avg_case_fatality_rate,
  coalesce(nc, 0) AS new_cases, coalesce(nd, 0) AS new_deaths,
  n IS NULL AS empty_warning
FROM months m LEFT JOIN per USING (report_month)"""

STAGING_CONSISTENCY_CHECK_SQL = _with(STAGING_CTE) + """
SELECT count(*) FILTER (WHERE death_total > positive_total) AS rows_deaths_above_cases,
  count(*) FILTER (WHERE death_total > positive_total) > 0 AS warning
FROM staging"""

ANOMALY_RATE_BY_MONTH_SQL = _with(STAGING_CTE, _MONTHS) + """,
per AS (SELECT report_month, count(*) AS n, count(*) FILTER (WHERE is_anomaly) AS a
        FROM staging GROUP BY report_month)
SELECT m.report_month,
  CASE WHEN coalesce(n, 0) > 0 THEN CAST(((2 * 10000 * a + n) // (2 * n)) / 100.0 AS DECIMAL(5,2))
       ELSE CAST(0 AS DECIMAL(5,2)) END AS anomaly_pct,
  coalesce(100 * a > 10 * n, false) AS warning
FROM months m LEFT JOIN per USING (report_month)"""

ANOMALOUS_ROWS_SQL = _with(STAGING_CTE) + """
SELECT report_date, county_fips, state_name, county_name, positive_total, death_total,
  case_fatality_rate
FROM staging WHERE is_anomaly"""

LAYER_ROW_RECONCILIATION_SQL = _with(STAGING_CTE, _MONTHS) + """,
r AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS report_month, count(*) AS raw_rows
      FROM raw_counts GROUP BY 1),
s AS (SELECT report_month, count(*) AS staging_rows FROM staging GROUP BY 1)
SELECT m.report_month, CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(staging_rows, 0) AS BIGINT) AS staging_rows,
  CASE WHEN coalesce(raw_rows, 0) = coalesce(staging_rows, 0) THEN 'ok'
       WHEN coalesce(staging_rows, 0) = 0 AND coalesce(raw_rows, 0) > 0 THEN 'left_out'
       ELSE 'mismatch' END AS status
FROM months m LEFT JOIN r USING (report_month) LEFT JOIN s USING (report_month)"""

STATE_NATIONAL_RECONCILIATION_SQL = _with(STAGING_CTE, NATIONAL_CTE, STATE_CTE) + """,
ss AS (SELECT metric_date, sum(new_cases) AS nc, sum(new_deaths) AS nd,
         sum(cumulative_cases) AS cc, sum(cumulative_deaths) AS cd, sum(counties_count) AS n
       FROM states GROUP BY metric_date)
SELECT metric_date,
  CAST(new_cases_total - coalesce(nc, 0) AS BIGINT) AS new_cases_diff,
  CAST(new_deaths_total - coalesce(nd, 0) AS BIGINT) AS new_deaths_diff,
  CAST(cumulative_cases - coalesce(cc, 0) AS BIGINT) AS cumulative_cases_diff,
  CAST(cumulative_deaths - coalesce(cd, 0) AS BIGINT) AS cumulative_deaths_diff,
  CAST(counties_reporting - coalesce(n, 0) AS BIGINT) AS counties_diff
FROM national LEFT JOIN ss USING (metric_date)"""

STAGING_QUARANTINE_SQL = _with(STAGING_CTE) + """
SELECT report_date, county_fips,
  list_filter([
    CASE WHEN rate_h < 0 OR rate_h > 10000 THEN 'rate_out_of_range' END,
    CASE WHEN length(county_fips) > 16 THEN 'county_fips_too_long' END,
    CASE WHEN length(county_name) > 64 THEN 'county_name_too_long' END,
    CASE WHEN length(state_name) > 32 THEN 'state_name_too_long' END,
    CASE WHEN length(data_source) > 32 THEN 'data_source_too_long' END], lambda x: x IS NOT NULL)
    AS broken_rules,
  CAST(rate_h / 100.0 AS DECIMAL(14,2)) AS case_fatality_rate
FROM cleaned
WHERE rate_h < 0 OR rate_h > 10000 OR length(county_fips) > 16 OR length(county_name) > 64
   OR length(state_name) > 32 OR coalesce(length(data_source) > 32, false)"""

RESTAGE_MONTH_SQL = _with(STAGING_CTE) + """
SELECT report_date, county_fips, county_name, state_name, positive_new_cases, positive_total,
  death_new_count, death_total, case_fatality_rate, is_anomaly, data_source, raw_ingested_at
FROM staging WHERE report_month = DATE '2021-03-01'"""
