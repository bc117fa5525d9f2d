"""Reference SQL (DuckDB dialect) for the feed profiles."""

from __future__ import annotations

from panelmetrics.plans.ingest_sql import PARSED_CTE

_COLUMNS = ["report_date", "county_fips", "county_name", "state_name", "positive_new_cases",
            "positive_total", "death_new_count", "death_total", "data_source"]

COLUMN_PROFILE_SQL = "WITH " + PARSED_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count,
  CAST(((2 * 10000 * (count(*) - count({c})) + count(*)) // (2 * count(*))) / 100.0
       AS DECIMAL(5,2)) AS null_pct,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, count(*) = count({c}) AS no_nulls
FROM parsed"""
    for c in _COLUMNS
)

_CANDIDATES = [
    ("report_date", "county_fips"),
    ("report_date", "state_name"),
    ("report_date", "county_name", "state_name"),
    ("report_date", "county_fips", "state_name"),
]


def _candidate(cols) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    tup = ", ".join(cols)
    return f"""SELECT '{" + ".join(cols)}' AS key_name,
  CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) AS rows_with_null,
  CAST(((2 * 10000 * count(*) FILTER (WHERE {any_null}) + count(*)) // (2 * count(*))) / 100.0
       AS DECIMAL(5,2)) AS null_pct,
  CAST(count(DISTINCT ({tup})) AS BIGINT) AS distinct_combinations,
  CAST(count(*) FILTER (WHERE NOT ({any_null}))
       - count(DISTINCT ({tup})) FILTER (WHERE NOT ({any_null})) AS BIGINT) AS duplicates
FROM parsed"""


COMPOSITE_KEY_CHECK_SQL = "WITH " + PARSED_CTE + ",\nc AS (\n" + "\nUNION ALL\n".join(
    _candidate(c) for c in _CANDIDATES
) + """)
SELECT *, CASE WHEN rows_with_null = 0 AND duplicates = 0 THEN 'key'
               WHEN duplicates = 0 THEN 'key_if_nulls_dropped' ELSE 'not_key' END AS verdict
FROM c"""

PROFILE_FIRST_ROWS_SQL = "WITH " + PARSED_CTE + """
SELECT p.* FROM parsed p LEFT JOIN feed_files f USING (file_name)
ORDER BY f.delivered_at IS NULL, f.delivered_at, p.file_name, p.line_no
LIMIT 1000"""
