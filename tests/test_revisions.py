"""Gaps, revisions, weekly figures and delivered CSV files."""

import datetime as dt

import oracle
from panelmetrics import jobs
from panelmetrics.operators import metrics
from panelmetrics.sources import feed

DAY = dt.date(2021, 3, 1)  # a Monday


def day(n):
    return DAY + dt.timedelta(days=n)


def test_top_of_a_date_keeps_ties(spark):
    rows = [(DAY, f"c{i}", i // 3) for i in range(300)]
    top = metrics.top_per_date(spark.createDataFrame(rows, "metric_date date, county_fips string, new_cases int"), 4)
    assert sorted(r.county_fips for r in top.collect()) == [f"c{i}" for i in range(294, 300)]


def test_csv_cells_with_quotes_breaks_and_short_records(spark):
    header = list(feed.S.REQUIRED_HEADERS)[::-1] + ["more"]
    text = ",".join(header) + '\r\n"a ""b"", c\nd",x\r\n\r\n' + ",".join(str(i) for i in range(10))
    files = spark.createDataFrame([("f", text), ("none", None), ("head", ",".join(header))], "file_name string, csv_text string")
    rows = sorted(feed.csv_lines(files).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3]
    assert rows[0][header[0]] == 'a "b", c\nd' and rows[0][header[1]] == "x" and rows[0][header[2]] is None
    assert [rows[1][h] for h in header[:9]] == [str(i) for i in range(9)]


def test_csv_files_that_were_not_delivered_or_lack_a_column(spark):
    listed = spark.createDataFrame([("f", DAY, "x", 1), ("gone", DAY, "x", 1)], "file_name string, delivered_at date, header_line string, byte_size long")
    files = spark.createDataFrame([("f", '"a",b\n1,2'), ("unlisted", "a\n1")], "file_name string, csv_text string")
    found = {r.file_name: (r.header_line, r.byte_size) for r in feed.csv_manifest(listed, files).collect()}
    assert found == {"f": ("a,b", 9), "gone": (None, None)}


def test_revisions_end_with_the_ingested_table(spark, small_dir):
    """Sums after all deliveries are those of the raw table after the ingest."""
    final = jobs.ingest_feed_files(spark, small_dir).groupBy("report_date").agg({"positive_new_cases": "sum", "*": "count"})
    want = {r[0]: (r["count(1)"], r["sum(positive_new_cases)"] or 0) for r in final.collect()}
    assert {r.report_date: (r.counties, r.last_new_cases) for r in jobs.count_revisions(spark, small_dir).collect()} == want


def test_county_table_still_matches_its_statement(spark, small_dir):
    from panelmetrics.operators.metrics_sql import COUNTY_METRICS_SQL

    oracle.assert_same(jobs.county_metrics(spark, small_dir), oracle.duck(small_dir), COUNTY_METRICS_SQL)
