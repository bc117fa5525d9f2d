"""Rerun, restart and plan-shape properties of the layer jobs."""

import datetime as dt

from pyspark.sql import functions as F

import oracle
from panelmetrics import jobs
from panelmetrics import schema as S
from panelmetrics.operators import clean, metrics
from panelmetrics.plans import ingest, refresh
from panelmetrics.plans.layers import LayerStore, with_partition
from panelmetrics.session import fresh_root
from panelmetrics.sources import tables

CMP = ["report_date", "county_fips", "positive_new_cases", "positive_total", "case_fatality_rate",
       "is_anomaly"]


def _loaded_store(spark, data_dir, label):
    store = LayerStore(spark, fresh_root(spark, label))
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    return store


def _snapshot(store):
    out = {}
    for layer, table in S.TABLES:
        df = store.read(layer, table).drop("created_at", "processed_at", "id")
        out[(layer, table)] = oracle.rows_of_spark(df, df.columns)
    return out


def test_feed_lines_are_brought_together_before_they_are_aggregated(spark, small_dir):
    updates = ingest.feed_updates(tables.feed_files(spark, small_dir), tables.case_reports(spark, small_dir))
    plan = updates._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(report_date" in line]
    assert len(moves) == 1 and "REPARTITION_BY_COL" in moves[0]


def test_backfill_rerun_and_restart(spark, small_dir):
    first, last = S.DEFAULT_FIRST_MONTH, S.DEFAULT_LAST_MONTH
    a = _loaded_store(spark, small_dir, "bf-a")
    refresh.backfill(a, first, last)
    snap = _snapshot(a)
    refresh.backfill(a, first, last)
    assert _snapshot(a) == snap
    b = _loaded_store(spark, small_dir, "bf-b")
    refresh.backfill(b, first, last, stop_after="state_metrics")
    assert b.read("analytics", "county_metrics").count() == 0
    refresh.backfill(b, first, last)
    assert _snapshot(b) == snap


def test_backfill_equals_month_by_month(spark, small_dir):
    months = refresh.month_list(dt.date(2021, 1, 1), dt.date(2021, 4, 1))
    a = _loaded_store(spark, small_dir, "mm-a")
    refresh.backfill(a, months[0], months[-1])
    b = _loaded_store(spark, small_dir, "mm-b")
    for m in months:
        refresh.restage(b, [m])
        refresh.run_metrics(b, [m], mode="upsert")
    assert _snapshot(a) == _snapshot(b)


def test_restage_month_rerun_same_rows(spark, small_dir):
    store = _loaded_store(spark, small_dir, "rs")
    m = [dt.date(2021, 3, 1)]
    refresh.restage(store, m)
    first = oracle.rows_of_spark(store.read("staging", "case_counts"), CMP)
    refresh.restage(store, m)
    assert oracle.rows_of_spark(store.read("staging", "case_counts"), CMP) == first
    assert first


def test_state_sums_equal_national_sums(spark, small_dir):
    rec = jobs.state_national_reconciliation(spark, small_dir)
    bad = rec.where(
        (F.col("new_cases_diff") != 0) | (F.col("cumulative_cases_diff") != 0) | (F.col("counties_diff") != 0)
    )
    assert rec.count() > 0 and bad.count() == 0


def test_result_independent_of_partitioning(spark, small_dir):
    raw = tables.raw_counts(spark, small_dir)
    a = metrics.county_metrics(clean.staging_rows(raw)).drop("created_at")
    b = metrics.county_metrics(clean.staging_rows(raw.repartition(7))).drop("created_at")
    assert oracle.rows_of_spark(a, a.columns) == oracle.rows_of_spark(b, b.columns)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_county_top_k_is_a_group_limit(spark, small_dir):
    plan = _plan(metrics.county_metrics(jobs.staged(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_and_pruned_scan(spark, small_dir):
    for name in ("county_hotspots", "state_series_default_top10", "ingest_summary", "column_profile",
                 "latest_feed_rows"):
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    plan = _plan(metrics.daily_national_metrics(jobs.staged(spark, small_dir)))
    assert "PushedFilters: [IsNotNull(report_date), GreaterThanOrEqual(report_date,2020-01-01)" in plan
    assert "ingested_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stored_layer_prunes_months(spark, small_dir):
    store = _loaded_store(spark, small_dir, "prune")
    df = clean.month_slice(store.read("raw", "case_counts"), dt.date(2021, 3, 1), dt.date(2021, 3, 1))
    plan = _plan(df)
    assert "PartitionFilters" in plan and "report_month" in plan.split("PartitionFilters")[1][:200]


def test_latest_snapshot_prunes_to_latest_month(spark, small_dir):
    from panelmetrics.operators import views

    store = _loaded_store(spark, small_dir, "latest")
    latest = views.latest_snapshot(store.read("raw", "case_counts"), "report_date")
    plan = _plan(latest)
    part = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "report_month" in part and "subquery" in part.lower()
    want = tables.raw_counts(spark, small_dir).agg(F.max("report_date")).first()[0]
    dates = {r[0] for r in latest.select("report_date").distinct().collect()}
    assert dates == {want}


def test_raw_rows_in_date_order_are_written_where_they_are_read(spark):
    def in_months(tasks, month):
        day = F.make_date(F.lit(2021), (month + 1).cast("int"), F.lit(1))
        return with_partition(spark.range(0, 1200, 1, tasks).select(day.alias("report_date")), "raw", "case_counts")

    assert refresh.lie_by_month(in_months(4, F.floor(F.col("id") / 100)))
    assert not refresh.lie_by_month(in_months(60, F.col("id") % 12))


def test_merging_lines_into_stored_months_moves_rows_once(spark):
    day, early, late = dt.date(2021, 3, 1), dt.datetime(2021, 4, 1), dt.datetime(2021, 4, 2)
    counts = ", ".join(f"{c} int" for c in S.COUNT_COLUMNS)
    columns = f"report_date date, county_fips string, county_name string, state_name string, {counts}, data_source string"
    stored = [(day, fips, "Old", "State", n, n, n, n, "a", early) for fips, n in (("1", 1), ("1", 2), ("2", 3), (None, 4), (None, 5))]
    target = with_partition(spark.createDataFrame(stored, f"{columns}, ingested_at timestamp_ntz"), "raw", "case_counts")
    lines = [(day, "1", "New", "State", None, 7, 7, 7, None, early, "f", 2), (day, "3", "First", "State", 8, 8, 8, 8, "b", early, "f", 3),
             (day, "3", "Second", "State", 9, 9, None, 9, "c", late, "e", 2)]
    kept = spark.createDataFrame(lines, f"{columns}, delivered_at timestamp_ntz, file_name string, line_no long")
    kept = with_partition(kept.withColumn("_order", F.struct("delivered_at", "file_name", "line_no")), "raw", "case_counts")
    merged = ingest.merge_lines(target, kept)
    expected = [
        (day, None, "Old", "State", 4, 4, 4, 4, "a", early), (day, None, "Old", "State", 5, 5, 5, 5, "a", early),
        (day, "1", "Old", "State", None, 7, 7, 7, None, early), (day, "1", "Old", "State", None, 7, 7, 7, None, early),
        (day, "2", "Old", "State", 3, 3, 3, 3, "a", early), (day, "3", "First", "State", 9, 9, None, 9, "c", early),
    ]
    assert sorted(map(tuple, merged.select(*ingest.RAW_COLUMNS).collect()), key=str) == sorted(expected, key=str)
    assert _plan(merged).split("Initial Plan")[0].count("Exchange") == 1
