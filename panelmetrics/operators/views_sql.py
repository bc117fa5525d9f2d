"""Reference SQL (DuckDB dialect) for the dashboard views with their default
parameters, built on the staging and metric statements of
:mod:`panelmetrics.operators.metrics_sql`."""

from __future__ import annotations

from panelmetrics.operators.metrics_sql import _ALL

_RANGE = "metric_date BETWEEN DATE '2021-01-20' AND DATE '2021-05-10'"

DATE_BOUNDS_SQL = _ALL + """
SELECT coalesce(min(metric_date), DATE '2020-01-01') AS min_date,
       coalesce(max(metric_date), current_date) AS max_date
FROM national"""

OVERVIEW_KPIS_SQL = _ALL + f"""
SELECT metric_date, new_cases_total, new_deaths_total, data_quality_score
FROM national WHERE {_RANGE} ORDER BY metric_date DESC LIMIT 1"""

NATIONAL_KPIS_SQL = _ALL + f"""
SELECT metric_date, new_cases_total, new_deaths_total, cases_growth_rate,
       avg_case_fatality_rate, data_quality_score
FROM national WHERE {_RANGE} ORDER BY metric_date DESC LIMIT 1"""

STATES_IN_RANGE_SQL = _ALL + f"""
SELECT count(DISTINCT state_name) AS state_count FROM states WHERE {_RANGE}"""

COUNTIES_IN_RANGE_SQL = _ALL + f"""
SELECT count(DISTINCT county_name) AS county_count FROM counties WHERE {_RANGE}"""

TOP_STATES_LATEST_SQL = _ALL + """
SELECT state_name, new_cases, cases_rank FROM states
WHERE metric_date = (SELECT max(metric_date) FROM states)
ORDER BY cases_rank, state_name LIMIT 10"""

TOP_COUNTIES_LATEST_SQL = _ALL + """
SELECT county_fips, county_name, new_cases, cases_7day_avg FROM counties
WHERE metric_date = (SELECT max(metric_date) FROM counties)
ORDER BY cases_7day_avg DESC, county_fips LIMIT 10"""

TRAILING_30_DAYS_SQL = _ALL + """
SELECT metric_date, new_cases_total, cases_7day_avg FROM national
WHERE metric_date >= (SELECT max(metric_date) FROM national) - INTERVAL 30 DAY
ORDER BY metric_date"""

NATIONAL_SERIES_SQL = _ALL + f"""
SELECT metric_date, new_cases_total, new_deaths_total, cumulative_cases, cumulative_deaths,
  cases_7day_avg, deaths_7day_avg, cases_growth_rate, avg_case_fatality_rate,
  data_quality_score, counties_reporting, states_reporting,
  CASE WHEN cases_growth_rate > 10 THEN 'red' WHEN cases_growth_rate > 0 THEN 'orange'
       ELSE 'green' END AS growth_band
FROM national WHERE {_RANGE} ORDER BY metric_date"""

STATE_LIST_SQL = _ALL + """
SELECT DISTINCT state_name FROM states ORDER BY state_name"""

_STATE_SERIES_COLS = """metric_date, state_name, new_cases, new_deaths, cumulative_cases,
  cumulative_deaths, case_fatality_rate, cases_7day_avg, cases_rank"""

_TOP10 = """top10 AS (
  SELECT state_name FROM states WHERE metric_date = (SELECT max(metric_date) FROM states)
  ORDER BY cases_rank, state_name LIMIT 10),
selection AS (
  SELECT """ + _STATE_SERIES_COLS + f""" FROM states
  WHERE state_name IN (SELECT state_name FROM top10) AND {_RANGE})"""

STATE_SERIES_DEFAULT_TOP10_SQL = _ALL + "," + _TOP10 + """
SELECT * FROM selection ORDER BY metric_date, cases_rank, state_name"""

STATE_SERIES_FOR_STATES_SQL = _ALL + f"""
SELECT {_STATE_SERIES_COLS} FROM states
WHERE state_name IN ('Veloria', 'veloria', 'Deorñer') AND {_RANGE}
ORDER BY metric_date, cases_rank, state_name"""

SELECTION_RANKING_SQL = _ALL + "," + _TOP10 + """
SELECT state_name, new_cases, cases_rank FROM selection
WHERE metric_date = (SELECT max(metric_date) FROM selection)
ORDER BY cases_rank, state_name LIMIT 10"""

CFR_DISTRIBUTION_SQL = _ALL + "," + _TOP10 + """
SELECT count(*) AS n,
  min(CAST(case_fatality_rate AS DOUBLE)) AS min_rate,
  quantile_cont(CAST(case_fatality_rate AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST(case_fatality_rate AS DOUBLE), 0.5) AS median,
  quantile_cont(CAST(case_fatality_rate AS DOUBLE), 0.75) AS q3,
  max(CAST(case_fatality_rate AS DOUBLE)) AS max_rate
FROM selection WHERE metric_date = (SELECT max(metric_date) FROM selection)"""

_HOTSPOTS = """hotspots AS (
  SELECT county_fips, county_name, state_name, new_cases, cumulative_cases, cumulative_deaths,
    case_fatality_rate, cases_7day_avg, trend_direction,
    CASE trend_direction WHEN 'increasing' THEN '⬆️' WHEN 'decreasing' THEN '⬇️'
      WHEN 'stable' THEN '➡️' END AS trend_arrow
  FROM counties WHERE metric_date = (SELECT max(metric_date) FROM counties) {trend}
  ORDER BY new_cases DESC, county_fips LIMIT 20)"""

COUNTY_HOTSPOTS_SQL = _ALL + "," + _HOTSPOTS.format(trend="") + "\nSELECT * FROM hotspots"

COUNTY_HOTSPOTS_INCREASING_SQL = (
    _ALL + "," + _HOTSPOTS.format(trend="AND trend_direction = lower('Increasing')")
    + "\nSELECT * FROM hotspots"
)

HOTSPOT_SUMMARY_SQL = _ALL + "," + _HOTSPOTS.format(trend="") + """
SELECT count(*) AS county_count,
  count(*) FILTER (WHERE trend_direction = 'increasing') AS increasing,
  count(*) FILTER (WHERE trend_direction = 'decreasing') AS decreasing,
  CAST(sum(CAST(case_fatality_rate * 100 AS BIGINT)) AS DOUBLE) / (count(case_fatality_rate) * 100)
    AS avg_case_fatality_rate
FROM hotspots"""

HOTSPOTS_BY_STATE_SQL = _ALL + "," + _HOTSPOTS.format(trend="") + """
SELECT state_name, count(*) AS county_count FROM hotspots
GROUP BY state_name ORDER BY state_name LIMIT 10"""

TREND_DISTRIBUTION_SQL = _ALL + "," + _HOTSPOTS.format(trend="") + """
SELECT trend_direction, count(*) AS county_count FROM hotspots
GROUP BY trend_direction ORDER BY county_count DESC, trend_direction"""

METRIC_TABLE_SUMMARY_SQL = _ALL + """
SELECT 'daily_national_metrics' AS table_name,
  'Daily national-level aggregates' AS description,
  max(metric_date) AS latest_date, count(*) AS row_count FROM national
UNION ALL SELECT 'state_metrics', 'State-level daily metrics with rankings',
  max(metric_date), count(*) FROM states
UNION ALL SELECT 'county_metrics', 'Top 100 counties per day with trends',
  max(metric_date), count(*) FROM counties"""
