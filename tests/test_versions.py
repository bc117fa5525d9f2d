"""Writes of many months take effect as one unit, or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.operators import clean, metrics
from panelmetrics.plans import refresh
from panelmetrics.plans.layers import ConcurrentWriteError, LayerStore, with_partition
from panelmetrics.session import fresh_root

D = dt.date


def raw_rows(spark, days, cases):
    rows = [(day, "01000001", "Ash", "Elm", cases, 100, 0, 1, None, dt.datetime(2022, 1, 1)) for day in days]
    return spark.createDataFrame(rows, S.RAW_SCHEMA)


def cases(df):
    return {r.report_date: r.positive_new_cases for r in df.collect()}


def test_a_stopped_write_leaves_the_old_table(spark):
    days = [D(2021, 1, 5), D(2021, 2, 5), D(2190, 3, 5)]
    store = LayerStore(spark, fresh_root(spark, "unit"))
    refresh.load_raw(store, raw_rows(spark, days, 1))
    old = store.read("raw", "case_counts")
    # The second month fails while the first one is written already.
    fails = F.when(F.col("report_date") == days[1], F.raise_error(F.lit("stopped"))).otherwise(F.lit(2)).cast("int")
    broken = with_partition(raw_rows(spark, days, 2).withColumn("positive_new_cases", fails), "raw", "case_counts")
    with pytest.raises(Exception, match="stopped"):
        store.write_months("raw", "case_counts", broken)
    assert cases(store.read("raw", "case_counts")) == dict.fromkeys(days, 1)

    refresh.load_raw(store, raw_rows(spark, days[:2], 2))
    assert cases(store.read("raw", "case_counts")) == {days[0]: 2, days[1]: 2, days[2]: 1}
    assert cases(old) == cases(store.read("raw", "case_counts", at=1)) == dict.fromkeys(days, 1)


def test_two_runs_cannot_both_write(spark):
    store = LayerStore(spark, fresh_root(spark, "race"))
    refresh.load_raw(store, raw_rows(spark, [D(2021, 1, 5)], 1))
    with pytest.raises(ConcurrentWriteError):
        store._commit("raw", "case_counts", 1, {})
    assert cases(store.read("raw", "case_counts")) == {D(2021, 1, 5): 1}


def test_the_catalog_follows_every_write(spark):
    spark.sql("DROP TABLE IF EXISTS raw.case_counts")
    days = [D(2021, 1, 5), D(2190, 3, 5)]
    store = LayerStore(spark, fresh_root(spark, "catalog"))
    store.declare()
    refresh.load_raw(store, raw_rows(spark, days, 1))
    assert cases(spark.table("raw.case_counts")) == dict.fromkeys(days, 1)
    refresh.load_raw(store, raw_rows(spark, days, 2))
    store.declare()
    assert cases(spark.table("raw.case_counts")) == dict.fromkeys(days, 2)
    store.replace_months("raw", "case_counts", store.read("raw", "case_counts").limit(0), [D(2021, 1, 1)])
    assert cases(spark.table("raw.case_counts")) == {days[1]: 2}
    for layer, table in S.TABLES:
        spark.sql(f"DROP TABLE {layer}.{table}")


def test_the_load_check_reads_no_columns(spark):
    store = LayerStore(spark, fresh_root(spark, "footers"))
    refresh.load_raw(store, raw_rows(spark, [D(2021, 1, 5), D(2190, 3, 5)], 1))
    check = refresh.stored_load_check(store)
    assert tuple(check.first()) == (2, 0)
    plan = check._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan and "PushedFilters: [Or(IsNull(report_date),IsNull(county_fips))]" in plan


def test_staging_moves_no_rows_and_numbers_them_apart(spark):
    days = [D(2021, month, day) for month in (1, 2, 3) for day in (1, 2, 3)]
    staged = clean.build_staging(raw_rows(spark, days, 1).repartition(4)).staged
    assert "Window" not in staged._jdf.queryExecution().executedPlan().toString()
    assert staged.select("id").distinct().count() == staged.count() == len(days)


def test_only_top_rows_carry_their_details(spark):
    rows = [(D(2021, 1, 1), fips, cases, "S", fips, 0, 9, 1, None) for fips, cases in (("a", 5), ("b", 5), ("c", 4))]
    columns = "report_date date, county_fips string, positive_new_cases int, state_name string, county_name string, death_new_count int, positive_total int, death_total int, case_fatality_rate decimal(5,2)"
    marked = metrics.mark_top(spark.createDataFrame(rows, columns), 1)
    assert {(r["county_fips"], r["_top"], r["county_name"]) for r in marked.collect()} == {("a", True, "a"), ("b", True, "b"), ("c", False, None)}
