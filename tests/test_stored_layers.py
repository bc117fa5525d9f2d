"""What stored layers must survive: odd months, other tables, corrections."""

import datetime as dt

from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.jobs import HOTSPOT_SOURCES
from panelmetrics.plans import layers, refresh
from panelmetrics.plans.ingest import RAW_COLUMNS
from panelmetrics.plans.layers import LayerStore, query_layers, with_partition
from panelmetrics.session import fresh_root


def _store(spark, label, rows):
    """A store whose raw layer holds one made-up row per (date, cases)."""
    values = {"county_fips": "01000001", "county_name": "Ash", "state_name": "Elm", "positive_total": 100, "death_new_count": 0, "death_total": 1}
    schema = S.TABLES[("raw", "case_counts")][0]
    full = [{**values, "report_date": day, "positive_new_cases": cases, "ingested_at": dt.datetime(2022, 1, 1)} for day, cases in rows]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in full], schema).select(*RAW_COLUMNS)
    store = LayerStore(spark, fresh_root(spark, label))
    refresh.load_raw(store, raw)
    return store


def test_months_outside_the_raw_partitions_are_staged(spark):
    days = [dt.date(2019, 12, 5), dt.date(2026, 12, 5), dt.date(2027, 1, 5)]
    store = _store(spark, "span", [(d, 3) for d in days])
    for day in days:
        refresh.restage(store, [day])
    assert {r[0] for r in store.read("staging", "case_counts").select("report_date").collect()} == set(days)


def test_reading_months_prunes_the_others(spark):
    store = _store(spark, "months", [(dt.date(2021, m, 1), m) for m in range(1, 13)])
    months = spark.createDataFrame([(dt.date(2021, 3, 1),), (None,)], "report_month date")
    read = store.read_months("raw", "case_counts", months)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "report_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.positive_new_cases for r in read.collect()] == [3]


def test_a_month_is_written_to_few_files(spark):
    store = _store(spark, "files", [(dt.date(2021, 3, 1 + d), d) for d in range(28)])
    rows = store.read("raw", "case_counts").repartition(16)
    store.write_months("raw", "case_counts", rows)
    assert len(store.read("raw", "case_counts").inputFiles()) == 1


def test_gathered_months_are_not_sorted_again(spark, monkeypatch):
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store = _store(spark, "gathered", [(dt.date(2021, month, 1), 0) for month in range(1, 7)])
    days = [dt.date(2021, month, day) for day in (3, 1, 2) for month in range(1, 7)]
    rows = store.read("raw", "case_counts").limit(1).withColumn("report_date", F.explode(F.lit(days))).select(*RAW_COLUMNS).checkpoint()
    for most in (layers.OPEN_MONTHS, 2):  # with two, the task has to sort after all
        monkeypatch.setattr(layers, "OPEN_MONTHS", most)
        store.write_months("raw", "case_counts", with_partition(rows, "raw", "case_counts"), gathered=True)
        stored = [r.report_date for r in store.read("raw", "case_counts").collect()]
        assert sorted(stored) == sorted(days)
        assert most == 2 or [day.day for day in stored if day.month == 2] == [3, 1, 2]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting


def test_declaring_and_querying_keep_existing_tables(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql("DROP TABLE IF EXISTS raw.case_counts")
    spark.sql("CREATE TABLE raw.case_counts USING parquet AS SELECT 42 AS kept")
    store = _store(spark, "declare", [(dt.date(2021, 3, 1), 7)])
    refresh.backfill(store, dt.date(2021, 3, 1), dt.date(2021, 3, 1))
    store.declare()
    sql = "SELECT positive_new_cases FROM {staging_case_counts} WHERE report_date = :day"
    found = query_layers(store, sql, {"day": dt.date(2021, 3, 1)})
    assert [r[0] for r in found.collect()] == [7]
    assert spark.table("raw.case_counts").first().kept == 42
    spark.sql("DROP TABLE raw.case_counts")


def test_a_second_backfill_rebuilds(spark):
    month = dt.date(2021, 3, 1)
    store = _store(spark, "again", [(month, 5)])
    refresh.backfill(store, month, month)
    fixed = store.read("raw", "case_counts").drop(S.PARTITION_COLUMN).withColumn("positive_new_cases", F.lit(999))
    refresh.load_raw(store, fixed.checkpoint())
    refresh.backfill(store, month, month)
    assert store.read("staging", "case_counts").first().positive_new_cases == 999


def test_upsert_keeps_stored_keys(spark):
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    store = _store(spark, "upsert", [(d, 1) for d in days])
    new = store.read("raw", "case_counts").where(F.col("report_date") == days[0]).withColumn("positive_new_cases", F.lit(2))
    store.upsert("raw", "case_counts", with_partition(new, "raw", "case_counts"))
    values = {r.report_date: r.positive_new_cases for r in store.read("raw", "case_counts").collect()}
    assert values == {days[0]: 2, days[1]: 1}


def test_no_rejects_read_as_no_rows(spark):
    month = dt.date(2021, 3, 1)
    store = _store(spark, "rejects", [(month, 5)])
    refresh.stage_rows(store, store.read("raw", "case_counts"), month, month, on_violation="quarantine")
    assert refresh.read_rejects(store).count() == 0


def test_metrics_are_traced_to_missing_raw_counts(spark):
    month, gap = dt.date(2021, 3, 1), dt.date(2021, 3, 2)
    store = _store(spark, "audit", [(month, 5), (gap, None)])
    refresh.backfill(store, month, month)
    found = query_layers(store, HOTSPOT_SOURCES).collect()
    assert [(r.metric_date, r.new_cases, r.raw_new_cases, r.reasons) for r in found] == [(gap, 0, None, ["new_cases_missing"])]
