"""Operators without a job of their own: CSV scan, file manifest, renames,
ordered dedupe, constraints, pivots and the hotspot detail table."""

import csv
import datetime as dt
import io
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.operators import clean, quality, views
from panelmetrics.plans import ingest
from panelmetrics.sources import feed

# Made-up feed files for the test: two header orders, a quoted name with a
# comma, a repeated key whose later line wins, and a missing-value token.
CSV_A = (
    "REPORT_DATE,COUNTY_FIPS_NUMBER,COUNTY_NAME,PROVINCE_STATE_NAME,"
    "PEOPLE_POSITIVE_NEW_CASES_COUNT,PEOPLE_POSITIVE_CASES_COUNT,PEOPLE_DEATH_NEW_COUNT,"
    "PEOPLE_DEATH_COUNT,DATA_SOURCE_NAME\n"
    '2020-03-01,01001,"Alpha, North",S1,5,5,0,0,src\n'
    "2020-03-01,01001,Alpha,S1,7,7,-1,0,src\n"
    "2020-03-01,NA,Beta,S1,-2,1,0,0,src\n"
)
CSV_B = (
    "COUNTY_FIPS_NUMBER,REPORT_DATE,PROVINCE_STATE_NAME,COUNTY_NAME,"
    "PEOPLE_POSITIVE_NEW_CASES_COUNT,PEOPLE_POSITIVE_CASES_COUNT,PEOPLE_DEATH_NEW_COUNT,"
    "PEOPLE_DEATH_COUNT,DATA_SOURCE_NAME,EXTRA\n"
    "02002,2020-03-02,S2,Gamma,3.0,10,0,1,src,x\n"
)


@pytest.fixture(scope="module")
def csv_dir():
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in (("a.csv", CSV_A), ("b.csv", CSV_B)):
        with open(os.path.join(d, name), "w") as fh:
            fh.write(text)
    return d


def test_csv_scan_binds_by_header_and_keeps_file_order(spark, csv_dir):
    df = feed.csv_scan(spark, csv_dir)
    parsed = feed.parse_feed_lines(df)
    rows = {(r["file_name"].rsplit("/", 1)[-1], r["county_name"]): r for r in parsed.collect()}
    assert rows[("a.csv", "Alpha, North")]["positive_new_cases"] == 5
    assert rows[("b.csv", "Gamma")]["county_fips"] == "02002"
    assert rows[("b.csv", "Gamma")]["positive_new_cases"] == 3
    assert rows[("a.csv", "Beta")]["county_fips"] is None
    kept = ingest.kept_lines(parsed).collect()
    last = [r for r in kept if r["county_fips"] == "01001"]
    assert len(last) == 1 and last[0]["county_name"] == "Alpha" and last[0]["line_no"] == 3


def test_csv_scan_parses_a_record_once_for_all_its_cells(spark, csv_dir, capsys):
    feed.csv_scan(spark, csv_dir).explain()
    assert {line.count("from_csv(") for line in capsys.readouterr().out.splitlines()} == {0, 1}


def test_csv_scan_of_files_in_many_splits(spark):
    # Made-up cells with line breaks, quotes, separators and blanks; one file has CRLF lines.
    rng, directory = random.Random(3), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = ["a", "é", " ", ",", '"', "\n", "\n\n", "\r\n", "2020-03-01", "", ";"]
    texts = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("empty.csv", "\n")):
        out = io.StringIO(newline="")
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(rng.sample([*S.REQUIRED_HEADERS, "EXTRA"], 9))
        for row in range(0 if name == "empty.csv" else 400):
            writer.writerow("".join(rng.choices(pieces, k=rng.randint(0, 6))) for _ in range(9 if row % 7 else 5))
            if row % 50 == 0:
                out.write(end)
        texts[name] = out.getvalue()
        with open(os.path.join(directory, name), "w", newline="") as file:
            file.write(texts[name])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        scanned = feed.csv_scan(spark, directory)
        assert spark.read.text(directory).rdd.getNumPartitions() > 5
        found = sorted((r["file_name"].rsplit("/", 1)[-1], *r[1:]) for r in scanned.na.fill("").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    whole = feed.csv_lines(spark.createDataFrame(list(texts.items()), "file_name string, csv_text string"))
    assert found == sorted(tuple(r) for r in whole.na.fill("").collect()) and len(found) == 800


def test_file_manifest_sizes(spark, csv_dir):
    rows = {r["file_name"].rsplit("/", 1)[-1]: r for r in feed.file_manifest(spark, csv_dir).collect()}
    assert rows["a.csv"]["byte_size"] == len(CSV_A.encode())
    assert rows["a.csv"]["size_mb"] == Decimal("0.00")


def test_rename_and_dedupe_keep_last(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new"), ("j", 1, "only")], ["A", "seq", "V"])
    renamed = clean.rename_project(df, {"A": "key", "seq": "seq", "V": "value"})
    assert renamed.columns == ["key", "seq", "value"]
    out = {r["key"]: r["value"] for r in clean.dedupe_keep_last(renamed, ["key"], "seq").collect()}
    assert out == {"k": "new", "j": "only"}


def test_enforce_constraints(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", -1), ("c", None)], "k string, total int")
    rules = [("total_negative", F.col("total") < 0)]
    valid, rejected = quality.enforce_constraints(df, rules, key=["k"], on_violation="quarantine")
    assert sorted(r["k"] for r in valid.collect()) == ["c"]
    got = {(r["k"], r["total"]): r["broken_rules"] for r in rejected.collect()}
    assert got[("b", -1)] == ["total_negative"]
    assert got[("a", 1)] == ["duplicate_key"]
    with pytest.raises(quality.ConstraintViolation):
        quality.enforce_constraints(df, rules)


def _selection(spark):
    rows = [
        (dt.date(2021, 1, 1), "A", 5, Decimal("1.00")),
        (dt.date(2021, 1, 1), "B", 7, Decimal("2.00")),
        (dt.date(2021, 1, 2), "A", 6, Decimal("3.00")),
    ]
    return spark.createDataFrame(rows, "metric_date date, state_name string, new_cases long, "
                                       "cases_7day_avg decimal(10,2)")


def test_pivots(spark):
    sel = _selection(spark)
    p = {r["metric_date"]: r for r in views.pivot_by_state(sel, "new_cases", ["A", "B"]).collect()}
    assert p[dt.date(2021, 1, 2)]["B"] == 0 and p[dt.date(2021, 1, 1)]["B"] == 7
    dates = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
    h = {r["state_name"]: r for r in views.cases_heatmap(sel, dates).collect()}
    assert h["B"]["2021-01-02"] is None and h["A"]["2021-01-02"] == 6


def test_hotspot_detail_titles(spark):
    row = (dt.date(2021, 1, 1), "S", "C", "00001", 5, 0, 10, 1, Decimal("10.00"), Decimal("5.00"),
           "increasing", dt.datetime(2024, 1, 1))
    counties = spark.createDataFrame([row], S.COUNTY_SCHEMA)
    detail = views.hotspot_detail(views.county_hotspots(counties, n=10))
    assert detail.columns[0] == "County" and detail.first()["Trend"] == "⬆️"
