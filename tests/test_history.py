"""Jobs over whole histories, deliveries taken back, and the dashboard's long
table, each against an independent statement."""

import datetime as dt

import pytest

import oracle
from panelmetrics import jobs
from panelmetrics import schema as S
from panelmetrics.operators import dashboard, history, metrics_sql, views_sql
from panelmetrics.operators import history_sql as HS
from panelmetrics.plans import ingest_sql
from panelmetrics.plans.layers import LayerStore

D = dt.date


@pytest.mark.parametrize("name", ["corrected_case_series", "hotspot_episodes", "fatality_rate_outliers", "reporting_coverage_by_period"])
def test_job_matches_reference_sql(spark, small_dir, name):
    oracle.assert_same(getattr(jobs, name)(spark, small_dir), oracle.duck(small_dir), getattr(HS, f"{name.upper()}_SQL"))


def test_rate_spread_equals_percentiles(spark):
    # Made-up rates: ties, one row only, and quartiles between two rates.
    rates = {D(2021, 1, 1): [5], D(2021, 1, 2): [0, 0, 0, 7], D(2021, 1, 3): [1, 2, 4, 8, 16, 32], D(2021, 1, 4): [3, 3, 9]}
    staging = spark.createDataFrame([(d, r / 100) for d, rs in rates.items() for r in rs], "report_date date, r double")
    staging = staging.selectExpr("report_date", "CAST(r AS decimal(5,2)) AS case_fatality_rate")
    got = {r.report_date: [float(r[c]) for c in ("least", "q1", "median", "q3", "greatest")] for r in history.daily_rate_spread(staging).collect()}
    staging.createOrReplaceTempView("made_up_rates")
    exact = spark.sql("SELECT report_date, percentile(case_fatality_rate, array(0, 0.25, 0.5, 0.75, 1)) AS p FROM made_up_rates GROUP BY 1")
    assert got == {r.report_date: pytest.approx(r.p) for r in exact.collect()}


@pytest.mark.parametrize("start, end", [(D(2021, 1, 31), D(2021, 1, 31)), (D(2021, 1, 2), D(2021, 2, 28)), (D(2020, 12, 1), D(2021, 1, 1)), (D(2022, 1, 1), D(2022, 2, 1))])
def test_any_range_is_counted_from_coverage(spark, start, end):
    rows = [(D(2021, 1, 1), "1", "A"), (D(2021, 1, 31), "2", "A"), (D(2021, 2, 28), "2", "B"), (D(2021, 3, 1), "3", "C")]
    coverage = history.daily_coverage(spark.createDataFrame(rows, "report_date date, county_fips string, state_name string"))
    inside = [r for r in rows if start <= r[0] <= end]
    assert tuple(history.reporting_in_range(coverage, start, end).first()) == (len({r[1] for r in inside}), len({r[2] for r in inside}))


def test_withdrawn_deliveries_leave_no_trace(spark, small_dir):
    columns = [f.name for f in S.RAW_SCHEMA.fields]
    tables = []
    for without in ("false", "delivered_at >= DATE '2022-04-01' AND delivered_at < DATE '2022-05-01'"):
        con = oracle.duck(small_dir)
        con.execute(f"CREATE OR REPLACE VIEW feed_files AS SELECT * FROM read_parquet('{small_dir}/feed_files.parquet') WHERE NOT ({without})")
        tables.append({r[:2]: r for r in oracle.rows_of_duck(con, ingest_sql.INGEST_FEED_FILES_SQL, columns)})
    before, after = tables
    want = {k: after.get(k, k + (None,) * (len(columns) - 2)) for k in before if before[k] != after.get(k)}
    found = jobs.withdraw_deliveries(spark, small_dir)
    assert {r[:2]: r for r in oracle.rows_of_spark(found, columns)} == want and want
    assert {r.change for r in found.collect() if (r.report_date, r.county_fips) in after} == {"restored"}


def test_dashboard_figures_come_from_stored_tables(spark, small_dir):
    found = jobs.dashboard_from_store(spark, small_dir)
    assert all("/analytics/" in f for f in found.inputFiles())
    got = {(r.view_name, r.item, r.measure): r.label if r.number is None else round(r.number, 9) for r in found.collect()}
    con, want = oracle.duck(small_dir), {}
    for view in {name for name, _, _ in got}:
        rows = con.sql(getattr(views_sql, f"{view.upper()}_SQL"))
        key = dashboard.VIEW_KEYS.get(view, ())
        for row in rows.fetchall():
            cells = dict(zip(rows.columns, map(oracle._norm, row)))
            item = "|".join(str(cells[k]) for k in key) or "all"
            for name, value in cells.items():
                if name not in key and name != "description":
                    want[(view, item, name)] = value.isoformat() if isinstance(value, D) else value
    assert len({view for view, _, _ in got}) == 17 and got == want


def test_continuous_metrics_equal_a_full_rebuild(spark, small_dir):
    con = oracle.duck(small_dir)
    con.execute(f"CREATE TABLE after_feed AS {ingest_sql.INGEST_FEED_FILES_SQL}")
    con.execute("CREATE OR REPLACE VIEW raw_counts AS SELECT * FROM after_feed")
    found = jobs.continuous_metrics_after_feed(spark, small_dir)
    oracle.assert_same(found, con, HS.CONTINUOUS_STATE_METRICS_SQL)
    folder = found.inputFiles()[0].split("/analytics/")[0]
    store = LayerStore(spark, folder)
    national = store.read("analytics", "national_metrics_continuous")
    oracle.assert_same(national.select("metric_date", "cases_7day_avg", "deaths_7day_avg", "cases_growth_rate", "deaths_growth_rate"),
                       con, metrics_sql.NATIONAL_METRICS_CONTINUOUS_SQL)
    counties = store.read("analytics", "county_metrics_continuous").drop(S.PARTITION_COLUMN)
    oracle.assert_same(counties, con, metrics_sql.COUNTY_METRICS_CONTINUOUS_SQL)


def test_scanned_files_are_stored_with_their_profile(spark, small_dir):
    records = jobs.feed_csv_scan(spark, small_dir)
    profile = spark.read.parquet(records.inputFiles()[0].split("/records/")[0] + "/profile")
    assert records.count() and {r[0] for r in profile.collect()} == set(S.FEED_COLUMNS.values())
