"""Reference SQL (DuckDB dialect) for feed parsing, file acceptance, the
ingest into raw and the feed profiles, used by the tests to check the Spark
jobs.  Tables are views named ``raw_counts``, ``case_reports`` and
``feed_files``."""

from __future__ import annotations

_TOKENS = "'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '#N/A', '<NA>'"


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _count(c: str) -> str:
    m = _missing(c)
    return (
        f"CASE WHEN regexp_full_match({m}, '-?[0-9]+(\\.0+)?') THEN "
        f"TRY_CAST(TRY_CAST(regexp_extract({m}, '^(-?[0-9]+)', 1) AS HUGEINT) AS INTEGER) END"
    )


def _date(c: str) -> str:
    m = _missing(c)
    return (
        f"CASE WHEN regexp_full_match({m}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN "
        f"CAST(try_strptime({m}, '%Y-%m-%d') AS DATE) END"
    )


PARSED_CTE = f"""
parsed AS (
  SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
    {_date('REPORT_DATE')} AS report_date,
    {_missing('COUNTY_FIPS_NUMBER')} AS county_fips,
    {_missing('COUNTY_NAME')} AS county_name,
    {_missing('PROVINCE_STATE_NAME')} AS state_name,
    {_count('PEOPLE_POSITIVE_NEW_CASES_COUNT')} AS positive_new_cases,
    {_count('PEOPLE_POSITIVE_CASES_COUNT')} AS positive_total,
    {_count('PEOPLE_DEATH_NEW_COUNT')} AS death_new_count,
    {_count('PEOPLE_DEATH_COUNT')} AS death_total,
    {_missing('DATA_SOURCE_NAME')} AS data_source
  FROM case_reports
)"""

_REQUIRED = [
    "REPORT_DATE", "COUNTY_FIPS_NUMBER", "COUNTY_NAME", "PROVINCE_STATE_NAME",
    "PEOPLE_POSITIVE_NEW_CASES_COUNT", "PEOPLE_POSITIVE_CASES_COUNT",
    "PEOPLE_DEATH_NEW_COUNT", "PEOPLE_DEATH_COUNT", "DATA_SOURCE_NAME",
]
_MISSING_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN NOT list_contains(string_split(header_line, ','), '{h}') THEN '{h}' END"
    for h in _REQUIRED
) + "], lambda x: x IS NOT NULL)"

ACCEPTANCE_CTE = PARSED_CTE + f""",
kept AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM parsed WHERE report_date IS NOT NULL AND county_fips IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY file_name, report_date, county_fips
                             ORDER BY line_no DESC) = 1
),
acc_base AS (
  SELECT f.file_name, f.delivered_at, f.header_line,
    (SELECT count(*) FROM case_reports c WHERE c.file_name = f.file_name) AS line_count,
    CASE WHEN header_line IS NULL OR len({_MISSING_LIST}) = 0 THEN NULL
         ELSE array_to_string({_MISSING_LIST}, ',') END AS missing_columns,
    (SELECT count(*) FROM kept k WHERE k.file_name = f.file_name
       AND (k.state_name IS NULL OR k.positive_total < 0 OR k.death_total < 0)) AS bad_kept
  FROM feed_files f
),
acceptance AS (
  SELECT file_name, delivered_at,
    CASE WHEN header_line IS NULL THEN 'missing'
         WHEN missing_columns IS NOT NULL THEN 'rejected_header'
         WHEN line_count = 0 THEN 'empty'
         WHEN bad_kept > 0 THEN 'rejected_rows'
         ELSE 'loaded' END AS status,
    CAST(line_count AS BIGINT) AS line_count, missing_columns,
    CAST(CASE WHEN header_line IS NULL OR missing_columns IS NOT NULL THEN 0 ELSE bad_kept END
         AS BIGINT) AS bad_lines
  FROM acc_base
),
loadable AS (
  SELECT k.*, a.delivered_at FROM kept k JOIN acceptance a USING (file_name)
  WHERE a.status = 'loaded'
)"""

PARSE_FEED_LINES_SQL = "WITH " + PARSED_CTE + "\nSELECT * FROM parsed"

FEED_FILE_ACCEPTANCE_SQL = "WITH " + ACCEPTANCE_CTE + """
SELECT file_name, status, line_count, missing_columns, bad_lines FROM acceptance"""

FEED_MANIFEST_SQL = """
SELECT f.file_name,
  CASE WHEN byte_size IS NOT NULL THEN
    CAST((sign(byte_size) * ((2 * 100 * abs(byte_size) + 1048576) // (2 * 1048576))) / 100.0
         AS DECIMAL(12,2)) END AS size_mb,
  byte_size IS NOT NULL AS present,
  CAST((SELECT count(*) FROM case_reports c WHERE c.file_name = f.file_name) AS BIGINT) AS line_count
FROM feed_files f"""

FEED_QUALITY_BY_FILE_SQL = "WITH " + PARSED_CTE + """,
q AS (
  SELECT file_name, count(*) AS lines,
    count(*) FILTER (WHERE report_date IS NULL) + count(*) FILTER (WHERE county_fips IS NULL)
      AS null_key_cells,
    count(*) FILTER (WHERE positive_new_cases < 0) + count(*) FILTER (WHERE death_new_count < 0)
      AS negative_cells,
    count(*) - count(DISTINCT (report_date, county_fips)) AS duplicate_lines
  FROM parsed GROUP BY file_name
)
SELECT file_name, CAST(lines AS BIGINT) AS lines, CAST(null_key_cells AS BIGINT) AS null_key_cells,
  CAST(negative_cells AS BIGINT) AS negative_cells, CAST(duplicate_lines AS BIGINT) AS duplicate_lines,
  CAST(((2 * 10000 * null_key_cells + 2 * lines) // (4 * lines)) / 100.0
       AS DECIMAL(5,2)) AS null_pct,
  CAST(((2 * 10000 * negative_cells + 2 * lines) // (4 * lines)) / 100.0
       AS DECIMAL(5,2)) AS negative_pct,
  100 * null_key_cells > 10 * 2 * lines AS null_warning,
  100 * negative_cells > 5 * 2 * lines AS negative_warning
FROM q"""

LATEST_FEED_ROWS_SQL = "WITH " + ACCEPTANCE_CTE + """
SELECT report_date, county_fips, county_name, state_name, positive_new_cases, positive_total,
  death_new_count, death_total, data_source, file_name, line_no
FROM loadable
QUALIFY row_number() OVER (PARTITION BY report_date, county_fips
                           ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1"""

INGEST_FEED_FILES_SQL = "WITH " + ACCEPTANCE_CTE + """,
firsts AS (
  SELECT report_date, county_fips, county_name, state_name, delivered_at FROM loadable
  QUALIFY row_number() OVER (PARTITION BY report_date, county_fips
                             ORDER BY delivered_at, file_name, line_no) = 1
),
lasts AS (
  SELECT report_date, county_fips, positive_new_cases, positive_total, death_new_count,
    death_total, data_source FROM loadable
  QUALIFY row_number() OVER (PARTITION BY report_date, county_fips
                             ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT r.report_date, r.county_fips, r.county_name, r.state_name,
  CASE WHEN l.county_fips IS NOT NULL THEN l.positive_new_cases ELSE r.positive_new_cases END AS positive_new_cases,
  CASE WHEN l.county_fips IS NOT NULL THEN l.positive_total ELSE r.positive_total END AS positive_total,
  CASE WHEN l.county_fips IS NOT NULL THEN l.death_new_count ELSE r.death_new_count END AS death_new_count,
  CASE WHEN l.county_fips IS NOT NULL THEN l.death_total ELSE r.death_total END AS death_total,
  CASE WHEN l.county_fips IS NOT NULL THEN l.data_source ELSE r.data_source END AS data_source,
  CAST(r.ingested_at AS TIMESTAMP) AS ingested_at
FROM raw_counts r LEFT JOIN lasts l USING (report_date, county_fips)
UNION ALL
SELECT f.report_date, f.county_fips, f.county_name, f.state_name, l.positive_new_cases,
  l.positive_total, l.death_new_count, l.death_total, l.data_source,
  CAST(f.delivered_at AS TIMESTAMP)
FROM firsts f JOIN lasts l USING (report_date, county_fips)
WHERE NOT EXISTS (SELECT 1 FROM raw_counts r
                  WHERE r.report_date = f.report_date AND r.county_fips = f.county_fips)"""

UPSERT_OUTCOME_BY_FILE_SQL = "WITH " + ACCEPTANCE_CTE + """,
firsts AS (
  SELECT report_date, county_fips, file_name FROM loadable
  QUALIFY row_number() OVER (PARTITION BY report_date, county_fips
                             ORDER BY delivered_at, file_name) = 1
),
ins AS (
  SELECT file_name, count(*) AS inserted FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM raw_counts r
                    WHERE r.report_date = f.report_date AND r.county_fips = f.county_fips)
  GROUP BY file_name
),
per AS (SELECT file_name, count(*) AS kept_lines FROM loadable GROUP BY file_name)
SELECT a.file_name, CAST(coalesce(kept_lines, 0) AS BIGINT) AS kept_lines,
  CAST(coalesce(inserted, 0) AS BIGINT) AS inserted,
  CAST(coalesce(kept_lines, 0) - coalesce(inserted, 0) AS BIGINT) AS updated
FROM acceptance a LEFT JOIN per USING (file_name) LEFT JOIN ins USING (file_name)
WHERE a.status = 'loaded'"""

RAW_RULE_VIOLATIONS_SQL = "WITH " + ACCEPTANCE_CTE + """
SELECT k.file_name, k.line_no, k.report_date, k.county_fips,
  list_filter([CASE WHEN k.state_name IS NULL THEN 'state_name_null' END,
               CASE WHEN k.positive_total < 0 THEN 'positive_total_negative' END,
               CASE WHEN k.death_total < 0 THEN 'death_total_negative' END],
              lambda x: x IS NOT NULL) AS broken_rules
FROM kept k JOIN acc_base a USING (file_name)
WHERE a.header_line IS NOT NULL AND a.missing_columns IS NULL
  AND (k.state_name IS NULL OR k.positive_total < 0 OR k.death_total < 0)"""

KEY_RECOMMENDATION_SQL = "WITH " + PARSED_CTE + """,
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE report_date IS NULL OR county_fips IS NULL) AS d
      FROM parsed)
SELECT CAST(n AS BIGINT) AS rows, CAST(d AS BIGINT) AS rows_dropped,
  CAST(((2 * 10000 * d + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS pct_dropped
FROM k"""

POST_LOAD_CHECK_SQL = "WITH ingested AS (" + INGEST_FEED_FILES_SQL + """)
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE report_date IS NULL OR county_fips IS NULL) AS null_key_rows,
  min(report_date) AS min_report_date, max(report_date) AS max_report_date
FROM ingested"""

INGEST_SUMMARY_SQL = f"""
WITH acc AS ({FEED_FILE_ACCEPTANCE_SQL}),
q AS ({FEED_QUALITY_BY_FILE_SQL}),
o AS ({UPSERT_OUTCOME_BY_FILE_SQL}),
r AS ({INGEST_FEED_FILES_SQL})
SELECT
  (SELECT count(*) FILTER (WHERE status = 'loaded') FROM acc) AS files_loaded,
  (SELECT count(*) FILTER (WHERE status IN ('rejected_header', 'rejected_rows')) FROM acc)
    AS files_rejected,
  (SELECT count(*) FILTER (WHERE status = 'missing') FROM acc) AS files_missing,
  (SELECT count(*) FILTER (WHERE status = 'empty') FROM acc) AS files_empty,
  (SELECT CAST(coalesce(sum(null_key_cells), 0) AS BIGINT) FROM q) AS null_key_cells,
  (SELECT CAST(coalesce(sum(negative_cells), 0) AS BIGINT) FROM q) AS negative_cells,
  (SELECT CAST(coalesce(sum(duplicate_lines), 0) AS BIGINT) FROM q) AS duplicate_lines,
  (SELECT CAST(coalesce(sum(kept_lines), 0) AS BIGINT) FROM o) AS lines_upserted,
  (SELECT CAST(coalesce(sum(inserted), 0) AS BIGINT) FROM o) AS rows_inserted,
  (SELECT CAST(coalesce(sum(updated), 0) AS BIGINT) FROM o) AS rows_updated,
  (SELECT count(*) FROM r) AS final_rows"""
