"""Incremental refresh against the tables recomputed from scratch."""

import oracle
from panelmetrics import jobs
from panelmetrics import schema as S
from panelmetrics.operators import clean, metrics
from panelmetrics.plans import ingest, refresh
from panelmetrics.sources import tables
from pyspark.sql import functions as F


def _rows(df):
    df = df.drop("created_at", S.PARTITION_COLUMN)
    return oracle.rows_of_spark(df, sorted(df.columns))


def test_replace_mode_equals_recomputed_tables(spark, small_dir):
    raw = tables.raw_counts(spark, small_dir)
    manifest, lines = tables.feed_files(spark, small_dir), tables.case_reports(spark, small_dir)
    touched = [r[0] for r in refresh.touched_months(manifest, lines).collect()]
    assert touched
    new_raw = ingest.ingest_feed_files(raw, manifest, lines)
    month = F.col(S.PARTITION_COLUMN)
    fresh = metrics.county_metrics(clean.staging_rows(new_raw)).where(month.isin(touched))
    old = metrics.county_metrics(clean.staging_rows(raw)).where(~month.isin(touched))
    want = _rows(fresh.unionByName(old))
    got = _rows(jobs.county_metrics_after_feed_replace(spark, small_dir))
    assert got == want


def test_upsert_mode_keeps_rows_that_left_the_top(spark, small_dir):
    replaced = _rows(jobs.county_metrics_after_feed_replace(spark, small_dir))
    upserted = _rows(jobs.incremental_refresh(spark, small_dir))
    assert set(replaced) <= set(upserted)
