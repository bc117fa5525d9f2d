"""Reference SQL (DuckDB dialect) for staging, the metric tables and the
dashboard views, used by the tests to check the Spark jobs.

Each statement reads the input tables as views named ``raw_counts``,
``case_reports`` and ``feed_files`` and states the result independently of
the Spark code.  Rounding is exact: ``n / d`` rounded half away from zero is
``sign(n) * ((2|n| + d) // 2d)`` in integers, and two-place values are kept
as integer hundredths until the final cast.
"""

from __future__ import annotations


def _round_div(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero (d > 0)."""
    return f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"


def _two_places(n: str, d: str, precision: int = 10) -> str:
    """Exact decimal(precision, 2) of n / d."""
    return f"CAST({_round_div(f'100 * ({n})', d)} / 100.0 AS DECIMAL({precision},2))"


# Staging rows built from raw_counts for 2020-01..2022-07, with months that
# break a staging rule left out.  rate_h is the fatality rate in hundredths.
STAGING_CTE = f"""
raw_in AS (
  SELECT * FROM raw_counts
  WHERE report_date >= DATE '2020-01-01' AND report_date < DATE '2022-08-01'
    AND county_fips IS NOT NULL
),
cleaned AS (
  SELECT report_date, county_fips,
    coalesce(county_name, 'Unknown') AS county_name,
    coalesce(state_name, 'Unknown') AS state_name,
    coalesce(positive_new_cases, 0) AS positive_new_cases,
    greatest(coalesce(positive_total, 0), 0) AS positive_total,
    coalesce(death_new_count, 0) AS death_new_count,
    greatest(coalesce(death_total, 0), 0) AS death_total,
    CASE WHEN positive_total > 0
      THEN {_round_div('100 * 100 * CAST(coalesce(death_total, 0) AS BIGINT)', 'CAST(positive_total AS BIGINT)')}
      ELSE 0 END AS rate_h,
    coalesce(positive_total < death_total
      OR (positive_total > 0 AND 2 * CAST(death_total AS BIGINT) > positive_total)
      OR positive_total < 0 OR death_total < 0, false) AS is_anomaly,
    data_source,
    CAST(ingested_at AS TIMESTAMP) AS raw_ingested_at,
    CAST(date_trunc('month', report_date) AS DATE) AS report_month
  FROM raw_in
),
bad_months AS (
  SELECT DISTINCT report_month FROM cleaned
  WHERE rate_h < 0 OR rate_h > 10000
     OR length(county_fips) > 16 OR length(county_name) > 64
     OR length(state_name) > 32 OR coalesce(length(data_source) > 32, false)
),
staging AS (
  SELECT c.*, CAST(rate_h / 100.0 AS DECIMAL(5,2)) AS case_fatality_rate
  FROM cleaned c
  WHERE report_month NOT IN (SELECT report_month FROM bad_months)
)"""

NATIONAL_CTE = f"""
nat_daily AS (
  SELECT report_date AS metric_date,
    CAST(sum(positive_new_cases) AS BIGINT) AS new_cases_total,
    CAST(sum(death_new_count) AS BIGINT) AS new_deaths_total,
    CAST(sum(positive_total) AS BIGINT) AS cumulative_cases,
    CAST(sum(death_total) AS BIGINT) AS cumulative_deaths,
    CAST(sum(rate_h) AS BIGINT) AS rate_h_sum,
    count(*) AS n_rows,
    count(*) FILTER (WHERE NOT is_anomaly) AS n_good,
    count(DISTINCT county_fips) AS counties,
    count(DISTINCT state_name) AS states,
    CAST(date_trunc('month', report_date) AS DATE) AS m
  FROM staging GROUP BY report_date
),
nat_win AS (
  SELECT *,
    sum(new_cases_total) OVER w7 AS s7c, count(*) OVER w7 AS c7,
    sum(new_deaths_total) OVER w7 AS s7d,
    lag(new_cases_total) OVER w AS pc, lag(new_deaths_total) OVER w AS pd
  FROM nat_daily
  WINDOW w AS (PARTITION BY m ORDER BY metric_date),
         w7 AS (PARTITION BY m ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
national AS (
  SELECT metric_date, new_cases_total, new_deaths_total, cumulative_cases, cumulative_deaths,
    CAST({_round_div('rate_h_sum', 'n_rows')} / 100.0 AS DECIMAL(5,2)) AS avg_case_fatality_rate,
    {_two_places('s7c', 'c7')} AS cases_7day_avg,
    {_two_places('s7d', 'c7')} AS deaths_7day_avg,
    CASE WHEN pc > 0 THEN {_two_places('100 * (new_cases_total - pc)', 'pc')}
      ELSE CAST(0 AS DECIMAL(10,2)) END AS cases_growth_rate,
    CASE WHEN pd > 0 THEN {_two_places('100 * (new_deaths_total - pd)', 'pd')}
      ELSE CAST(0 AS DECIMAL(10,2)) END AS deaths_growth_rate,
    CAST(counties AS INTEGER) AS counties_reporting,
    CAST(states AS INTEGER) AS states_reporting,
    {_two_places('n_good', 'n_rows', 3)} AS data_quality_score
  FROM nat_win
)"""

STATE_CTE = f"""
st_daily AS (
  SELECT report_date AS metric_date, state_name,
    CAST(sum(positive_new_cases) AS BIGINT) AS new_cases,
    CAST(sum(death_new_count) AS BIGINT) AS new_deaths,
    CAST(sum(positive_total) AS BIGINT) AS cumulative_cases,
    CAST(sum(death_total) AS BIGINT) AS cumulative_deaths,
    CAST({_round_div('CAST(sum(rate_h) AS BIGINT)', 'count(*)')} / 100.0 AS DECIMAL(5,2)) AS case_fatality_rate,
    CAST(count(DISTINCT county_fips) AS INTEGER) AS counties_count,
    CAST(date_trunc('month', report_date) AS DATE) AS m
  FROM staging GROUP BY report_date, state_name
),
st_win AS (
  SELECT *,
    sum(new_cases) OVER w7 AS s7c, sum(new_deaths) OVER w7 AS s7d, count(*) OVER w7 AS c7
  FROM st_daily
  WINDOW w7 AS (PARTITION BY m, state_name ORDER BY metric_date
                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
states AS (
  SELECT metric_date, state_name, new_cases, new_deaths, cumulative_cases, cumulative_deaths,
    case_fatality_rate,
    {_two_places('s7c', 'c7')} AS cases_7day_avg,
    {_two_places('s7d', 'c7')} AS deaths_7day_avg,
    CAST(rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC) AS INTEGER) AS cases_rank,
    CAST(rank() OVER (PARTITION BY metric_date ORDER BY new_deaths DESC) AS INTEGER) AS deaths_rank,
    counties_count
  FROM st_win
)"""


def _county_cte(partition: str) -> str:
    return f"""
co_win AS (
  SELECT report_date AS metric_date, state_name, county_name, county_fips,
    positive_new_cases AS new_cases, death_new_count AS new_deaths,
    CAST(positive_total AS BIGINT) AS cumulative_cases,
    CAST(death_total AS BIGINT) AS cumulative_deaths,
    case_fatality_rate,
    sum(positive_new_cases) OVER w7 AS s7, count(*) OVER w7 AS c7,
    sum(positive_new_cases) OVER w3 AS s3, count(*) OVER w3 AS c3,
    sum(positive_new_cases) OVER wb AS sb, count(*) OVER wb AS cb
  FROM staging
  WINDOW w7 AS (PARTITION BY {partition} ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY {partition} ORDER BY report_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY {partition} ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND 3 PRECEDING)
),
co_ranked AS (
  SELECT metric_date, state_name, county_name, county_fips, new_cases, new_deaths,
    cumulative_cases, cumulative_deaths, case_fatality_rate,
    {_two_places('s7', 'c7')} AS cases_7day_avg,
    CASE WHEN coalesce(cb, 0) = 0 THEN 'stable'
         WHEN CAST(s3 AS BIGINT) * cb > CAST(sb AS BIGINT) * c3 THEN 'increasing'
         WHEN CAST(s3 AS BIGINT) * cb < CAST(sb AS BIGINT) * c3 THEN 'decreasing'
         ELSE 'stable' END AS trend_direction,
    rank() OVER (PARTITION BY metric_date ORDER BY new_cases DESC) AS rk
  FROM co_win
),
counties AS (SELECT * EXCLUDE (rk) FROM co_ranked WHERE rk <= 100)"""


COUNTY_CTE = _county_cte("report_month, county_fips")
COUNTY_CONTINUOUS_CTE = _county_cte("county_fips")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_ALL = _with(STAGING_CTE, NATIONAL_CTE, STATE_CTE, COUNTY_CTE)

DAILY_NATIONAL_METRICS_SQL = _ALL + "\nSELECT * FROM national"
STATE_METRICS_SQL = _ALL + "\nSELECT * FROM states"
COUNTY_METRICS_SQL = _ALL + "\nSELECT * FROM counties"
COUNTY_METRICS_CONTINUOUS_SQL = (
    _with(STAGING_CTE, _county_cte("county_fips")) + "\nSELECT * FROM counties"
)

NATIONAL_METRICS_CONTINUOUS_SQL = _with(STAGING_CTE, NATIONAL_CTE.replace(
    "PARTITION BY m ORDER BY", "ORDER BY")) + """
SELECT metric_date, cases_7day_avg, deaths_7day_avg, cases_growth_rate, deaths_growth_rate
FROM national"""

NATIONAL_METRICS_EXCLUDING_ANOMALIES_SQL = _with(STAGING_CTE) + f""",
ex_daily AS (
  SELECT report_date AS metric_date,
    CAST(coalesce(sum(positive_new_cases) FILTER (WHERE NOT is_anomaly), 0) AS BIGINT) AS new_cases_total,
    CAST(coalesce(sum(death_new_count) FILTER (WHERE NOT is_anomaly), 0) AS BIGINT) AS new_deaths_total,
    CAST(coalesce(sum(positive_total) FILTER (WHERE NOT is_anomaly), 0) AS BIGINT) AS cumulative_cases,
    CAST(coalesce(sum(death_total) FILTER (WHERE NOT is_anomaly), 0) AS BIGINT) AS cumulative_deaths,
    CAST(coalesce(sum(rate_h) FILTER (WHERE NOT is_anomaly), 0) AS BIGINT) AS rate_h_sum,
    count(*) FILTER (WHERE NOT is_anomaly) AS n_ok,
    count(*) AS n_rows,
    count(DISTINCT state_name) FILTER (WHERE NOT is_anomaly) AS states,
    CAST(date_trunc('month', report_date) AS DATE) AS m
  FROM staging GROUP BY report_date
),
ex_win AS (
  SELECT *,
    sum(new_cases_total) OVER w7 AS s7c, count(*) OVER w7 AS c7,
    sum(new_deaths_total) OVER w7 AS s7d,
    lag(new_cases_total) OVER w AS pc, lag(new_deaths_total) OVER w AS pd
  FROM ex_daily
  WINDOW w AS (PARTITION BY m ORDER BY metric_date),
         w7 AS (PARTITION BY m ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT metric_date, new_cases_total, new_deaths_total, cumulative_cases, cumulative_deaths,
  CASE WHEN n_ok > 0 THEN CAST({_round_div('rate_h_sum', 'n_ok')} / 100.0 AS DECIMAL(5,2))
       ELSE CAST(0 AS DECIMAL(5,2)) END AS avg_case_fatality_rate,
  {_two_places('s7c', 'c7')} AS cases_7day_avg,
  {_two_places('s7d', 'c7')} AS deaths_7day_avg,
  CASE WHEN pc > 0 THEN {_two_places('100 * (new_cases_total - pc)', 'pc')}
    ELSE CAST(0 AS DECIMAL(10,2)) END AS cases_growth_rate,
  CASE WHEN pd > 0 THEN {_two_places('100 * (new_deaths_total - pd)', 'pd')}
    ELSE CAST(0 AS DECIMAL(10,2)) END AS deaths_growth_rate,
  CAST(n_ok AS INTEGER) AS counties_reporting,
  CAST(states AS INTEGER) AS states_reporting,
  {_two_places('n_ok', 'n_rows', 3)} AS data_quality_score
FROM ex_win"""
