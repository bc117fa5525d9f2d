"""Composed layer jobs: initial raw load, ingest, restage, metric runs,
backfill and incremental refresh.

Each job reads the layers it needs from a :class:`LayerStore`, computes the
new rows with the operators, and rewrites whole months.  Every job can be
rerun: it rewrites the same months with the same rows.  A backfill records
each finished stage in a small progress table, so a restart after a stop
resumes with the first unfinished stage instead of starting over.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X
from panelmetrics.operators import clean, metrics
from panelmetrics.operators import quality as Q
from panelmetrics.plans import ingest as IG
from panelmetrics.plans.layers import LayerStore, with_partition
from panelmetrics.sources.feed import csv_lines, csv_manifest, parse_feed_lines

log = logging.getLogger(__name__)

#: Files that a month may have whatever its size, and rows of a file that is not small.
FEW_FILES, FILE_ROWS = 4, 100_000

METRIC_TABLES = ("daily_national_metrics", "state_metrics", "county_metrics")


def month_list(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Calendar months from ``first`` to ``last``, both included."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# ---------------------------------------------------------------------- raw


def load_raw(store: LayerStore, raw: DataFrame) -> None:
    """Write raw rows into the raw layer, month by month (catch-all included).

    Raw rows mostly lie in the order of their dates.  Then they are written by
    the tasks that read them, without moving."""
    rows = with_partition(raw.select(*IG.RAW_COLUMNS), "raw", "case_counts")
    store.write_months("raw", "case_counts", rows, gathered=lie_by_month(rows))


def lie_by_month(rows: DataFrame) -> bool:
    """Whether each month's rows lie in few tasks, or in so large shares that a
    file for each of them is no small one.  ``rows`` come straight from a table,
    of which only the dates are read."""
    shares = rows.groupBy(F.spark_partition_id().alias("task"), S.PARTITION_COLUMN).count()
    found = shares.agg(F.count("*").alias("files"), F.count_distinct(S.PARTITION_COLUMN).alias("months"), F.sum("count").alias("rows")).first()
    return found["files"] <= max(FEW_FILES * found["months"], (found["rows"] or 0) / FILE_ROWS)


def ingest_into_raw(store: LayerStore, manifest: DataFrame, lines: DataFrame) -> IG.IngestReport:
    """Apply every accepted feed file to the stored raw layer, as one unit.

    The feed is parsed once; the parsed lines, the kept lines and the files'
    acceptance are each written to the work folder, where per-file outcome and
    merge read them.  Only the raw months holding an updated key
    are read, merged and rewritten, and the check afterwards reads no rows of
    the others.  Returns the run's per-file report, whose ``result`` is the
    stored table after the load.
    """
    parsed = materialise(store, parse_feed_lines(lines), "parsed")
    kept = materialise(store, IG.kept_lines(parsed), "kept")
    acceptance = materialise(store, IG.feed_file_acceptance(manifest, lines, kept), "acceptance")
    updated = with_partition(IG.loadable_kept_lines(manifest, lines, kept, acceptance), "raw", "case_counts")
    # Every updated key lies in a touched month, so the stored keys of those
    # months are all the outcome needs to tell inserts from updates.
    stored = store.read_months("raw", "case_counts", updated)
    for row in acceptance.where("status != 'loaded'").groupBy("status").count().collect():
        log.warning("feed files not loaded, %s: %d", row["status"], row["count"])
    # Calendar months of the updated keys (one row per month).
    updated_months = sorted(r[0] for r in updated.select(X.month_start(F.col("report_date"))).distinct().collect())
    report = IG.IngestReport(
        acceptance=acceptance,
        quality=materialise(store, Q.feed_quality(parsed), "quality"),
        outcome=materialise(store, IG.upsert_outcome_by_file(stored, manifest, lines, kept, acceptance), "outcome"),
        result=stored,
        updated_months=updated_months,
    )
    store.write_months("raw", "case_counts", IG.merge_lines(stored, updated), gathered=True)
    report.check = Q.verify_load(stored_load_check(store))
    report.result = store.read("raw", "case_counts").drop(S.PARTITION_COLUMN)
    return report


def stored_load_check(store: LayerStore) -> DataFrame:
    """``row_count`` and ``null_key_rows`` of the stored raw layer.

    Neither reads the stored rows: the count needs no column, so it comes from
    the file footers, and footers also say which files hold no null keys.
    """
    raw = store.read("raw", "case_counts")
    no_key = raw.where(F.col("report_date").isNull() | F.col("county_fips").isNull())
    counts = raw.agg(F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn("null_key_rows", no_key.agg(F.count(F.lit(1))).scalar())


def ingest_csv_files(store: LayerStore, manifest: DataFrame, files: DataFrame) -> IG.IngestReport:
    """Apply delivered CSV files (``file_name``, ``csv_text``) to the stored raw
    layer.  Their own headers decide whether they load; the files are scanned
    once."""
    lines = materialise(store, csv_lines(files), "lines")
    return ingest_into_raw(store, materialise(store, csv_manifest(manifest, files), "manifest"), lines)


def materialise(store: LayerStore, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the store's work folder and read it back, cutting
    its lineage (the shared folder survives a lost executor)."""
    import uuid

    path = f"{store.root}/_work/{name}-{uuid.uuid4().hex[:8]}"
    df.write.option("compression", "zstd").parquet(path)
    return store.spark.read.parquet(path)


def touched_months(manifest: DataFrame, lines: DataFrame, first: _dt.date = S.DEFAULT_FIRST_MONTH,
                   last: _dt.date = S.DEFAULT_LAST_MONTH) -> DataFrame:
    """Calendar months in ``first``..``last`` holding a key that a loaded feed
    file upserts (column ``report_month``)."""
    updates = IG.feed_updates(manifest, lines)
    return clean.month_slice(updates, first, last).select(
        X.month_start(F.col("report_date")).alias(S.PARTITION_COLUMN)
    ).distinct()


# ------------------------------------------------------------------ staging


class StagingRuleError(RuntimeError):
    """A month to restage breaks a staging rule."""


def restage(store: LayerStore, months: list[_dt.date], now: Column | None = None,
            on_bad_month: str = "empty", watch: Callable[[DataFrame], DataFrame] | None = None) -> clean.StagingResult:
    """Replace the listed staging months with freshly cleaned raw rows.

    A month with no raw rows ends up empty.  For a month that breaks a
    staging rule, ``on_bad_month`` chooses: 'empty' leaves it out whole (its
    staging rows are what the staging build gives: none), 'keep' keeps its
    stored rows, and 'fail' raises before anything is written.  ``watch`` may
    add an observation to the rows that are written.
    """
    if on_bad_month not in ("empty", "keep", "fail"):
        raise ValueError("on_bad_month must be 'empty', 'keep' or 'fail'")
    months = sorted({_dt.date(m.year, m.month, 1) for m in months})
    if not months:
        raise ValueError("no months to restage")
    raw = store.read("raw", "case_counts")
    res = clean.build_staging(raw, months[0], months[-1], now=now)
    staged = res.staged.where(F.col(S.PARTITION_COLUMN).isin(months))
    status = res.month_status.where(F.col(S.PARTITION_COLUMN).isin(months)).collect()  # <= len(months)
    bad = {r[0] for r in status if r["broken_rows"] > 0}
    if bad:
        log.warning("staging rules broken; months left out: %s", sorted(bad))
        if on_bad_month == "fail":
            raise StagingRuleError(f"staging rules broken in {sorted(bad)}")
    keep = [m for m in months if not (on_bad_month == "keep" and m in bad)]
    store.replace_months("staging", "case_counts", watch(staged) if watch else staged, keep, gathered=True)
    res.left_out = sorted(bad)
    return res


def stage_rows(store: LayerStore, raw: DataFrame, first: _dt.date = S.DEFAULT_FIRST_MONTH,
               last: _dt.date = S.DEFAULT_LAST_MONTH, on_violation: str = "exclude_month",
               now: Column | None = None) -> clean.StagingResult:
    """Clean ``raw`` (any raw DataFrame) into the store's staging months.

    Every month from ``first`` to ``last`` is replaced as a unit.  In the
    default mode a month breaking a staging rule is left out (it ends up
    empty); with ``on_violation='quarantine'`` only its breaking rows are
    set aside.  Either way the breaking rows, with the rules they break, are
    written to the staging layer's reject table for review.
    """
    months = month_list(first, last)
    res = clean.build_staging(raw, first, last, now=now, on_violation=on_violation)
    status = res.month_status.collect()  # one row per month with raw rows
    bad = sorted(r[0] for r in status if r["broken_rows"] > 0)
    if bad and on_violation != "quarantine":
        log.warning("staging rules broken; months left out: %s", bad)
    store.replace_months("staging", "case_counts", res.staged, months)
    store.replace_months("staging", "case_counts_rejects", res.rejected, months)
    return res


def read_rejects(store: LayerStore) -> DataFrame:
    """Rows set aside by staging rules, with the rules each breaks."""
    return store.read("staging", "case_counts_rejects")


# ------------------------------------------------------------------ metrics


def metric_rows(staging: DataFrame, k: int = 100, window_scope: str = "month",
                now: Column | None = None) -> dict[str, DataFrame]:
    """The three metric tables computed from staging rows."""
    return {
        "daily_national_metrics": metrics.daily_national_metrics(staging, window_scope, now=now),
        "state_metrics": metrics.state_metrics(staging, window_scope, now=now),
        "county_metrics": metrics.county_metrics(staging, k, window_scope, now=now),
    }


def run_metrics(store: LayerStore, months: list[_dt.date], mode: str = "upsert", k: int = 100,
                tables=METRIC_TABLES, now: Column | None = None) -> None:
    """Recompute the metric tables for the listed months from stored staging.

    Windows see only the listed months' rows (month-scoped windows restart
    every month anyway).  ``mode='upsert'`` keeps stored rows absent from the
    new result (a county that left the top k stays); ``'replace'`` makes each
    listed month hold exactly the new rows.
    """
    if mode not in ("upsert", "replace"):
        raise ValueError("mode must be 'upsert' or 'replace'")
    months = sorted({_dt.date(m.year, m.month, 1) for m in months})
    staging = store.read("staging", "case_counts").where(F.col(S.PARTITION_COLUMN).isin(months))
    rows = metric_rows(staging, k, now=now)
    for name in tables:
        if mode == "upsert":
            store.upsert("analytics", name, rows[name])
        else:
            store.replace_months("analytics", name, rows[name], months)


# ----------------------------------------------------------------- backfill

BACKFILL_STAGES = ("staging",) + METRIC_TABLES


def _progress_dir(store: LayerStore, first: _dt.date, last: _dt.date) -> str:
    return f"{store.root}/_backfill_progress/{first.isoformat()}_{last.isoformat()}"


def _done_stages(store: LayerStore, first: _dt.date, last: _dt.date) -> set[str]:
    """Stages already finished for this month range (one marker file each)."""
    return set(store._names(_progress_dir(store, first, last)))


def _mark_done(store: LayerStore, stage: str, first: _dt.date, last: _dt.date) -> None:
    """Record a finished stage with an empty marker file in the shared folder."""
    path, fs = store._file_system(f"{_progress_dir(store, first, last)}/{stage}")
    fs.create(path, True).close()


def _clear_progress(store: LayerStore, first: _dt.date, last: _dt.date) -> None:
    """Remove the marker files that this backfill made."""
    for stage in BACKFILL_STAGES:
        path, fs = store._file_system(f"{_progress_dir(store, first, last)}/{stage}")
        fs.delete(path, False)


def backfill(store: LayerStore, first: _dt.date, last: _dt.date, k: int = 100,
             now: Column | None = None, stop_after: str | None = None) -> list[_dt.date]:
    """Rebuild staging, then the three metric tables, for ``first``..``last``.

    Each stage covers every month in one plan (no loop over months) and
    replaces those months as units.  Finished stages are recorded, so a
    restart resumes with the next one; when the last one is done the record is
    cleared, so a later backfill rebuilds everything from raw as it is then.
    ``stop_after`` ends the run after the named stage (used to exercise restarts).  Returns the months left out by staging rules.
    """
    months = month_list(first, last)
    done = _done_stages(store, months[0], months[-1])
    left_out: list[_dt.date] = []
    for stage in BACKFILL_STAGES:
        if stage not in done:
            if stage == "staging":
                left_out = restage(store, months, now=now).left_out
            else:
                run_metrics(store, months, mode="replace", k=k, tables=(stage,), now=now)
            _mark_done(store, stage, months[0], months[-1])
        if stop_after == stage:
            break
    if _done_stages(store, months[0], months[-1]) >= set(BACKFILL_STAGES):
        _clear_progress(store, months[0], months[-1])
    return left_out


def table_month_counts(store: LayerStore) -> DataFrame:
    """(table_name, report_month, row_count) of staging and the metric tables."""
    parts = []
    for layer, table, label in [("staging", "case_counts", "staging")] + [
        ("analytics", t, t) for t in METRIC_TABLES
    ]:
        parts.append(
            store.read(layer, table)
            .groupBy(S.PARTITION_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(label).alias("table_name"), S.PARTITION_COLUMN, "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- incremental refresh


def incremental_refresh(store: LayerStore, manifest: DataFrame, lines: DataFrame,
                        county_mode: str = "upsert", k: int = 100,
                        now: Column | None = None,
                        first: _dt.date = S.DEFAULT_FIRST_MONTH,
                        last: _dt.date = S.DEFAULT_LAST_MONTH) -> list[_dt.date]:
    """Ingest the feed into raw, restage the touched months and refresh their
    metrics.  National and state tables are upserted; the county table is
    upserted (default) or, with ``county_mode='replace'``, has each touched
    month replaced.  Touched months are the calendar months in
    ``first``..``last`` holding an updated key; other months are left as
    they were.  Returns the touched months."""
    report = ingest_into_raw(store, manifest, lines)
    months = [m for m in report.updated_months
              if _dt.date(first.year, first.month, 1) <= m <= _dt.date(last.year, last.month, 1)]
    if not months:
        return months
    restage(store, months, now=now)
    run_metrics(store, months, mode="upsert", k=k,
                tables=("daily_national_metrics", "state_metrics"), now=now)
    run_metrics(store, months, mode=county_mode, k=k, tables=("county_metrics",), now=now)
    return months
