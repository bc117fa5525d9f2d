"""Hand-built cases for the rules that are easy to get wrong: exact
rounding, rate and flag on raw values, month-scoped windows, rank ties,
parsing, the two upsert flavours and month replacement."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.operators import clean, metrics
from panelmetrics.plans import ingest
from panelmetrics.plans.layers import LayerStore, with_partition
from panelmetrics.session import fresh_root
from panelmetrics.sources import feed

D = dt.date


def now_col():
    """A fixed run time, so results do not depend on the clock."""
    return F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz")


def raw_rows(spark, rows):
    """rows: (date, fips, cases_total, deaths_total, new_cases)."""
    data = [
        (d, f, f"County {f}", "State A", n, c, 0, de, "src", dt.datetime(2021, 1, 1))
        for d, f, c, de, n in rows
    ]
    return spark.createDataFrame(data, S.RAW_SCHEMA)


def test_rate_and_flag_read_raw_values(spark):
    cases = [
        (160, 23, Decimal("14.38"), False),
        (100, 50, Decimal("50.00"), False),
        (100, 51, Decimal("51.00"), True),
        (0, 3, Decimal("0.00"), True),
        (None, 5, Decimal("0.00"), False),
        (10, None, Decimal("0.00"), False),
        (2, 3, Decimal("150.00"), True),
        (1, 20, Decimal("2000.00"), True),
        (-4, 0, Decimal("0.00"), True),
        (10, -1, Decimal("-10.00"), True),
    ]
    raw = raw_rows(spark, [(D(2020, 3, i + 1), f"{i:05d}", c, d, 1) for i, (c, d, _, _) in enumerate(cases)])
    got = {r["county_fips"]: r for r in clean.clean_rows(raw, now_col()).collect()}
    for i, (c, d, rate, flag) in enumerate(cases):
        row = got[f"{i:05d}"]
        assert row["_rate"] == rate, (c, d)
        assert row["is_anomaly"] is flag, (c, d)
        assert row["positive_total"] == max(c or 0, 0)
        assert row["death_total"] == max(d or 0, 0)


def test_bad_rate_leaves_month_out_or_quarantines(spark):
    raw = raw_rows(spark, [
        (D(2020, 3, 1), "00001", 100, 10, 1),
        (D(2020, 3, 2), "00001", 2, 3, 1),  # rate 150: breaks the range rule
        (D(2020, 4, 1), "00001", 100, 10, 1),
    ])
    res = clean.build_staging(raw, D(2020, 3, 1), D(2020, 4, 1), now=now_col())
    assert [r[0] for r in res.staged.select("report_date").collect()] == [D(2020, 4, 1)]
    assert [r[0] for r in res.left_out_months.collect()] == [D(2020, 3, 1)]
    q = clean.build_staging(raw, D(2020, 3, 1), D(2020, 4, 1), now=now_col(), on_violation="quarantine")
    assert q.staged.count() == 2
    rej = q.rejected.collect()
    assert len(rej) == 1 and rej[0]["broken_rules"] == ["rate_out_of_range"]
    assert rej[0]["case_fatality_rate"] == Decimal("150.00")


def test_month_windows_restart_and_continuous(spark):
    news = [10, 20, 0, -5, 30, 30, 40, 5, 7, 14]
    dates = [D(2020, 1, 24) + dt.timedelta(days=i) for i in range(10)]
    raw = raw_rows(spark, [(d, "00001", 100, 0, n) for d, n in zip(dates, news)])
    staged = clean.build_staging(raw, D(2020, 1, 1), D(2020, 2, 1), now=now_col()).staged

    def run(scope):
        rows = metrics.county_metrics(staged, window_scope=scope, now=now_col()).orderBy("metric_date").collect()
        return [(float(r["cases_7day_avg"]), r["trend_direction"]) for r in rows]

    month = run("month")
    assert [m[0] for m in month] == [10.0, 15.0, 10.0, 6.25, 11.0, 14.17, 17.86, 17.14, 7.0, 10.5]
    assert [m[1] for m in month] == ["stable"] * 3 + ["decreasing"] * 2 + ["increasing"] * 3 + ["stable"] * 2
    cont = run("continuous")
    assert [c[0] for c in cont][-2:] == [15.29, 17.29]
    assert [c[1] for c in cont][-2:] == ["increasing", "decreasing"]
    nat = metrics.daily_national_metrics(staged, now=now_col()).orderBy("metric_date").collect()
    growth = [float(r["cases_growth_rate"]) for r in nat]
    assert growth == [0.0, 100.0, -100.0, 0.0, 0.0, 0.0, 33.33, -87.5, 0.0, 100.0]
    natc = metrics.daily_national_metrics(staged, window_scope="continuous", now=now_col())
    assert [float(r["cases_growth_rate"]) for r in natc.orderBy("metric_date").collect()][8] == 40.0


def test_rank_ties_keep_more_than_k(spark):
    raw = raw_rows(spark, [(D(2020, 3, 1), f"{i:05d}", 100, 0, n) for i, n in enumerate([9, 7, 7, 1])])
    staged = clean.staging_rows(raw, D(2020, 3, 1), D(2020, 3, 1), now=now_col())
    kept = metrics.county_metrics(staged, k=2, now=now_col())
    assert sorted(r["new_cases"] for r in kept.collect()) == [7, 7, 9]
    st = metrics.state_metrics(staged.withColumn("state_name", F.col("county_fips")), now=now_col())
    ranks = {r["state_name"]: r["cases_rank"] for r in st.collect()}
    assert sorted(ranks.values()) == [1, 2, 2, 4]


def test_mean_cfr_and_quality_score_are_exact(spark):
    raw = raw_rows(spark, [(D(2020, 3, 1), "00001", 10, 1, 1), (D(2020, 3, 1), "00002", 1000, 10, 1)])
    nat = metrics.daily_national_metrics(clean.staging_rows(raw, D(2020, 3, 1), D(2020, 3, 1), now=now_col()), now=now_col())
    assert nat.first()["avg_case_fatality_rate"] == Decimal("5.50")
    rows = [(D(2020, 3, 1), f"{i:05d}", 10, 9 if i == 0 else 0, 1) for i in range(8)]
    nat = metrics.daily_national_metrics(
        clean.staging_rows(raw_rows(spark, rows), D(2020, 3, 1), D(2020, 3, 1), now=now_col()), now=now_col())
    assert nat.first()["data_quality_score"] == Decimal("0.88")


def test_parse_feed_cells(spark):
    # Made-up feed cells covering tokens, decimals and invalid dates.
    cols = ["file_name", "line_no", *S.REQUIRED_HEADERS, "REPORT_NOTE"]
    rows = [
        ("f", 2, "2022-02-30", "01001", "A ", "S", "12.0", "NA", "-3", "1.50", "x", None),
        ("f", 3, "14/03/2022", "n/a", "", "None", "99999999999", "7.00", "", "<NA>", "#N/A", "n"),
        ("f", 4, "2022-03-14", "0100", "b", "S", "-0", "2147483648", "5", "00012", "NULL ", None),
    ]
    lines = spark.createDataFrame(rows, cols)
    got = {r["line_no"]: r for r in feed.parse_feed_lines(lines).collect()}
    assert got[2]["report_date"] is None and got[2]["county_fips"] == "01001"
    assert got[2]["county_name"] == "A " and got[2]["positive_new_cases"] == 12
    assert got[2]["positive_total"] is None and got[2]["death_new_count"] == -3
    assert got[2]["death_total"] is None
    assert got[3]["report_date"] is None and got[3]["county_fips"] is None
    assert got[3]["county_name"] is None and got[3]["state_name"] is None
    assert got[3]["positive_new_cases"] is None and got[3]["positive_total"] == 7
    assert got[3]["data_source"] is None
    assert got[4]["report_date"] == D(2022, 3, 14) and got[4]["positive_new_cases"] == 0
    assert got[4]["positive_total"] is None and got[4]["death_total"] == 12
    assert got[4]["data_source"] == "NULL "
    with pytest.raises(feed.MissingColumnsError):
        feed.parse_feed_lines(lines.drop("PEOPLE_DEATH_COUNT"))


def _lines(spark, rows):
    cols = ["file_name", "line_no", *S.REQUIRED_HEADERS]
    full = [(f, n, d, fips, name, st, new, "10", "0", "1", "src") for f, n, d, fips, name, st, new in rows]
    return spark.createDataFrame(full, cols)


def _manifest(spark, files):
    header = ",".join(S.REQUIRED_HEADERS)
    return spark.createDataFrame(
        [(f, dt.datetime(2022, 1, i + 1), 100, header, "feed") for i, f in enumerate(files)],
        "file_name string, delivered_at timestamp_ntz, byte_size bigint, header_line string, feed_name string",
    )


def test_ingest_keeps_stored_names_and_last_counts(spark):
    stored = spark.createDataFrame(
        [(D(2022, 1, 3), "01001", "Old", "S", 5, 10, 0, 1, "src", dt.datetime(2021, 1, 1))], S.RAW_SCHEMA)
    lines = _lines(spark, [
        ("a.csv", 2, "2022-01-03", "01001", "New", "S", "7"),
        ("a.csv", 3, "2022-01-03", "01001", "Newer", "S", None),   # later line of the same key wins
        ("a.csv", 4, "2022-01-04", "01001", "First", "S", "1"),
        ("b.csv", 2, "2022-01-04", "01001", "Second", "S", "2"),
    ])
    out = {r["report_date"]: r for r in ingest.ingest_feed_files(stored, _manifest(spark, ["a.csv", "b.csv"]), lines).collect()}
    assert out[D(2022, 1, 3)]["county_name"] == "Old"
    assert out[D(2022, 1, 3)]["positive_new_cases"] is None
    assert out[D(2022, 1, 3)]["ingested_at"] == dt.datetime(2021, 1, 1)
    assert out[D(2022, 1, 4)]["county_name"] == "First"
    assert out[D(2022, 1, 4)]["positive_new_cases"] == 2
    assert out[D(2022, 1, 4)]["ingested_at"] == dt.datetime(2022, 1, 1)
    outcome = {r["file_name"]: r for r in ingest.upsert_outcome_by_file(
        stored, _manifest(spark, ["a.csv", "b.csv"]), lines).collect()}
    assert (outcome["a.csv"]["kept_lines"], outcome["a.csv"]["inserted"]) == (2, 1)
    assert (outcome["b.csv"]["kept_lines"], outcome["b.csv"]["inserted"]) == (1, 0)


def test_file_with_bad_kept_line_is_rejected(spark):
    lines = _lines(spark, [
        ("a.csv", 2, "2022-01-03", "01001", "X", None, "1"),   # no state, but replaced below
        ("a.csv", 3, "2022-01-03", "01001", "X", "S", "1"),
        ("b.csv", 2, "2022-01-03", "01002", "Y", None, "1"),
    ])
    acc = {r["file_name"]: r for r in ingest.feed_file_acceptance(
        _manifest(spark, ["a.csv", "b.csv", "c.csv"]), lines).collect()}
    assert acc["a.csv"]["status"] == "loaded"
    assert acc["b.csv"]["status"] == "rejected_rows" and acc["b.csv"]["bad_lines"] == 1
    assert acc["c.csv"]["status"] == "empty"


def test_upsert_and_replace_months(spark):
    store = LayerStore(spark, fresh_root(spark, "test-writes"))

    def county(day, fips, name, cases):
        row = (day, "S", name, fips, cases, 0, 10, 0, Decimal("0.00"), Decimal("1.00"), "stable",
               dt.datetime(2024, 1, 1))
        return with_partition(spark.createDataFrame([row], S.COUNTY_SCHEMA), "analytics", "county_metrics")

    store.upsert("analytics", "county_metrics", county(D(2020, 1, 5), "X", "Old", 5))
    store.upsert("analytics", "county_metrics", county(D(2020, 2, 5), "X", "Feb", 5))
    store.upsert("analytics", "county_metrics", county(D(2020, 1, 5), "Y", "New", 9))
    names = sorted(r["county_name"] for r in store.read("analytics", "county_metrics").collect())
    assert names == ["Feb", "New", "Old"]
    store.replace_months("analytics", "county_metrics", county(D(2020, 1, 5), "Y", "Only", 9),
                         [D(2020, 1, 1)])
    names = sorted(r["county_name"] for r in store.read("analytics", "county_metrics").collect())
    assert names == ["Feb", "Only"]
    empty = county(D(2020, 1, 5), "Y", "None", 9).limit(0)
    store.replace_months("analytics", "county_metrics", empty, [D(2020, 1, 1)])
    names = sorted(r["county_name"] for r in store.read("analytics", "county_metrics").collect())
    assert names == ["Feb"]


def test_feed_measurements_and_key_check_on_five_lines(spark):
    # Made-up feed lines: a repeated key, a blank and a token county id, a
    # line with neither key part.
    cols = ["file_name", "line_no", *S.REQUIRED_HEADERS]
    rows = [
        ("f.csv", 2, "2020-03-01", "01001", "A", "S", "5", "5", "0", "0", "src"),
        ("f.csv", 3, "2020-03-01", "01001", "A", "S", "7", "7", "-1", "0", "src"),
        ("f.csv", 4, "2020-03-01", "", "B", "S", "1", "1", "0", "0", "src"),
        ("f.csv", 5, "2020-03-01", "NA", "C", "S", "-2", "1", "0", "0", "src"),
        ("f.csv", 6, "", "", "D", "S", "3", "3", "0", "0", "src"),
    ]
    parsed = feed.parse_feed_lines(spark.createDataFrame(rows, cols))
    from panelmetrics.operators import profile, quality

    q = quality.feed_quality(parsed).first()
    assert (q["null_key_cells"], q["negative_cells"], q["duplicate_lines"]) == (4, 2, 2)
    assert q["null_pct"] == Decimal("40.00") and q["negative_pct"] == Decimal("20.00")
    assert q["null_warning"] and q["negative_warning"]
    kept = ingest.kept_lines(parsed).collect()
    assert len(kept) == 1 and kept[0]["line_no"] == 3 and kept[0]["county_fips"] == "01001"
    check = {r["key_name"]: r for r in profile.composite_key_check(parsed).collect()}
    k = check["report_date + county_fips"]
    assert (k["rows_with_null"], k["distinct_combinations"], k["duplicates"], k["verdict"]) == (
        3, 3, 1, "not_key")
