"""Feed ingestion: file acceptance, kept lines, and the upsert into raw.

Files load one at a time in order of (delivered_at, file_name).  Applying
them one by one would be a driver-side loop of joins; instead the final
state is derived in one pass, which gives the same table:

* within a file, the last line of each key (by ``line_no``) is kept;
* across the loaded files, a key's counts and ``data_source`` come from its
  last kept line in load order, and, for a key not yet stored, the names and
  ``ingested_at`` (the file's ``delivered_at``) from its first one;
* a stored key keeps its names and ``ingested_at``.

Both "first" and "last" are ``min_by`` / ``max_by`` aggregates keyed by
(report_date, county_fips), so work spreads by key and a file holding a
third of all lines is no hot spot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.operators import quality as Q
from panelmetrics.sources import feed as FD

VALUE_COLUMNS = ["county_name", "state_name", *S.MEASURE_COLUMNS]
RAW_COLUMNS = [f.name for f in S.RAW_SCHEMA.fields]


def kept_lines(parsed: DataFrame) -> DataFrame:
    """The last line of each (report_date, county_fips) within each file, by
    ``line_no``; lines with a null key part are dropped.  Exact repeats share
    a ``line_no`` and collapse into one."""
    latest = F.max_by(F.struct(*VALUE_COLUMNS), F.col("line_no"))
    return (
        parsed.where(F.col("report_date").isNotNull() & F.col("county_fips").isNotNull())
        .groupBy("file_name", "report_date", "county_fips")
        .agg(F.max("line_no").alias("line_no"), latest.alias("_v"))
        .select("file_name", "line_no", "report_date", "county_fips", "_v.*")
    )


def _missing_headers(header: Column) -> Column:
    parts = F.split(header, ",", -1)
    return F.array_compact(
        F.array(*[F.when(~F.array_contains(parts, h), F.lit(h)) for h in S.REQUIRED_HEADERS])
    )


def header_verdict() -> list[Column]:
    """Of a manifest row: whether its file is ``absent`` (never arrived), or
    ``incomplete`` (a required column is not in its header)."""
    header = F.col("header_line")
    return [header.isNull().alias("absent"), (F.size(_missing_headers(header)) > 0).alias("incomplete")]


STATUS_ORDER = ("missing", "rejected_header", "empty", "rejected_rows", "loaded")


def feed_file_acceptance(manifest: DataFrame, lines: DataFrame,
                         kept: DataFrame | None = None) -> DataFrame:
    """Verdict for each listed feed file as one load unit.

    ``status`` is the first that applies of: 'missing' (never arrived),
    'rejected_header' (a required column is absent from its header),
    'empty' (no lines), 'rejected_rows' (a kept line breaks a raw rule),
    'loaded'.  Per-file counts are aggregates joined to the manifest.
    """
    if kept is None:
        kept = kept_lines(FD.parse_feed_lines(lines))
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    bad = (
        kept.where(Q.breaks_raw_rule())
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_kept"))
    )
    missing = _missing_headers(F.col("header_line"))
    m = (
        manifest.join(counts, "file_name", "left")
        .join(bad, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            "header_line",
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
            F.when(F.size(missing) > 0, F.concat_ws(",", missing)).alias("missing_columns"),
            F.coalesce("bad_kept", F.lit(0)).cast("long").alias("_bad"),
        )
    )
    incomplete = F.col("missing_columns").isNotNull()
    bad_lines = F.when(incomplete | F.col("header_line").isNull(), F.lit(0)).otherwise(F.col("_bad"))
    status = (
        F.when(F.col("header_line").isNull(), "missing")
        .when(incomplete, "rejected_header")
        .when(F.col("line_count") == 0, "empty")
        .when(bad_lines > 0, "rejected_rows")
        .otherwise("loaded")
    )
    return m.select(
        "file_name",
        status.alias("status"),
        "line_count",
        "missing_columns",
        bad_lines.cast("long").alias("bad_lines"),
        "delivered_at",
    )


def loaded_files(acceptance: DataFrame) -> DataFrame:
    """(file_name, delivered_at) of the files that load."""
    return acceptance.where(F.col("status") == "loaded").select("file_name", "delivered_at")


def loadable_kept_lines(manifest: DataFrame, lines: DataFrame, kept: DataFrame | None = None,
                        acceptance: DataFrame | None = None) -> DataFrame:
    """Kept lines of loaded files, with ``delivered_at`` and the load order
    ``_order`` = (delivered_at, file_name, line_no).

    ``kept`` and ``acceptance`` may pass in :func:`kept_lines` and
    :func:`feed_file_acceptance` already computed (and persisted) by the
    caller, so several results of one load parse the feed once.  Both joined
    tables have a row per file, not per line, so they go to the lines.
    """
    if kept is None:
        kept = kept_lines(FD.parse_feed_lines(lines))
    if acceptance is None:
        acceptance = feed_file_acceptance(manifest, lines, kept)
    return in_load_order(kept.join(F.broadcast(loaded_files(acceptance)), "file_name", "left_semi"), manifest)


def in_load_order(kept: DataFrame, manifest: DataFrame) -> DataFrame:
    """Kept lines of listed files with ``delivered_at`` and ``_order``."""
    return kept.join(
        F.broadcast(manifest.select("file_name", "delivered_at")), "file_name"
    ).withColumn("_order", F.struct("delivered_at", "file_name", "line_no"))


def latest_feed_rows(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """The latest version of every key across all loadable files, in load order."""
    kept = loadable_kept_lines(manifest, lines)
    last = F.max_by(F.struct(*VALUE_COLUMNS, "file_name", "line_no"), F.col("_order"))
    return (
        kept.groupBy("report_date", "county_fips")
        .agg(last.alias("_v"))
        .select("report_date", "county_fips", "_v.*")
    )


def feed_updates(manifest: DataFrame, lines: DataFrame, kept: DataFrame | None = None,
                 acceptance: DataFrame | None = None) -> DataFrame:
    """Net effect of all loaded files per key: the first line's names and
    ``delivered_at`` (used only for new keys) and the last line's measures.

    A key has at most one kept line in a file, so the lines are brought together
    before they are aggregated: aggregates of single lines take more room."""
    if kept is None:
        kept = kept_lines(FD.parse_feed_lines(lines))
    if acceptance is None:
        acceptance = feed_file_acceptance(manifest, lines, kept)
    loaded = kept.join(F.broadcast(loaded_files(acceptance)), "file_name", "left_semi")
    return net_updates(in_load_order(loaded.repartition(*S.KEY), manifest))


def net_updates(kept: DataFrame) -> DataFrame:
    """The updates of :func:`feed_updates` from :func:`loadable_kept_lines`."""
    first = F.min_by(F.struct("county_name", "state_name", "delivered_at"), F.col("_order"))
    last = F.max_by(F.struct(*S.MEASURE_COLUMNS), F.col("_order"))
    return kept.groupBy("report_date", "county_fips").agg(first.alias("_f"), last.alias("_l"))


def merge_measures(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert of net feed updates into raw rows (the raw layer's merge rule).

    A new key inserts with the first line's names and ``ingested_at``; a
    stored key takes the last line's counts and ``data_source``, nulls
    included, and keeps its names and ``ingested_at``.  Presence markers,
    not ``coalesce``, decide which side wins, so a null update overwrites.
    """
    t = target.select(*RAW_COLUMNS, F.lit(True).alias("_in_t"))
    u = updates.select("report_date", "county_fips", "_f", "_l", F.lit(True).alias("_in_u"))
    j = t.join(u, list(S.KEY), "full_outer")
    in_t, in_u = F.col("_in_t").isNotNull(), F.col("_in_u").isNotNull()
    cols = [F.col("report_date"), F.col("county_fips")]
    for c in ("county_name", "state_name"):
        cols.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_f.{c}")).alias(c))
    for c in S.MEASURE_COLUMNS:
        cols.append(F.when(in_u, F.col(f"_l.{c}")).otherwise(F.col(c)).alias(c))
    cols.append(
        F.when(in_t, F.col("ingested_at"))
        .otherwise(F.col("_f.delivered_at"))
        .cast("timestamp_ntz")
        .alias("ingested_at")
    )
    return j.select(*cols)


def merge_lines(stored: DataFrame, kept: DataFrame) -> DataFrame:
    """``merge_measures`` of stored months and the net updates of ``kept`` lines in
    load order, both with ``report_month``, gathered by month.

    Rows and lines are brought together once, in the order of months and keys.
    Each key's lines then follow its stored rows, so neither a join nor the
    write moves the rows again.
    """
    month = S.PARTITION_COLUMN
    lines = kept.select(month, *S.KEY, *VALUE_COLUMNS, F.col("delivered_at").cast("timestamp_ntz").alias("ingested_at"), "_order")
    both = stored.select(month, *RAW_COLUMNS).unionByName(lines, allowMissingColumns=True)
    in_order = Window.partitionBy(month, *S.KEY).orderBy("_order")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = both.repartitionByRange(month, *S.KEY).select(
        "*",
        F.row_number().over(in_order).alias("_place"),
        F.max_by(F.struct(*S.MEASURE_COLUMNS), F.col("_order")).over(whole).alias("_l"),
    ).where(F.col("_order").isNull() | (F.col("_place") == 1))
    measures = {c: F.when(F.col("_l").isNotNull(), F.col(f"_l.{c}")).otherwise(F.col(c)) for c in S.MEASURE_COLUMNS}
    return merged.withColumns(measures).select(*RAW_COLUMNS, month)


def ingest_feed_files(raw: DataFrame, manifest: DataFrame, lines: DataFrame,
                      kept: DataFrame | None = None) -> DataFrame:
    """The raw table after loading every accepted feed file in delivery order."""
    return merge_measures(raw, feed_updates(manifest, lines, kept))


def upsert_outcome_by_file(raw: DataFrame, manifest: DataFrame, lines: DataFrame,
                           kept: DataFrame | None = None, acceptance: DataFrame | None = None) -> DataFrame:
    """Per loaded file: kept lines, keys it inserted and keys it updated.

    A key is inserted by the first loaded file (in load order) that carries
    it, unless the raw table already held it.
    """
    acc = feed_file_acceptance(manifest, lines, kept) if acceptance is None else acceptance
    kept = loadable_kept_lines(manifest, lines, kept, acceptance)
    per_file = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept_lines"))
    first = (
        kept.groupBy("report_date", "county_fips")
        .agg(F.min(F.struct("delivered_at", "file_name")).alias("_first"))
        .join(raw.select(*S.KEY), list(S.KEY), "left_anti")
        .groupBy(F.col("_first.file_name").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("inserted"))
    )
    out = loaded_files(acc).join(per_file, "file_name", "left").join(first, "file_name", "left")
    k = F.coalesce("kept_lines", F.lit(0)).cast("long")
    i = F.coalesce("inserted", F.lit(0)).cast("long")
    return out.select("file_name", k.alias("kept_lines"), i.alias("inserted"), (k - i).alias("updated"))


def raw_rule_violations(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Kept lines of files with a complete header that break a raw rule,
    naming each broken rule."""
    complete = manifest.where(
        F.col("header_line").isNotNull() & (F.size(_missing_headers(F.col("header_line"))) == 0)
    ).select("file_name")
    kept = kept_lines(FD.parse_feed_lines(lines)).join(complete, "file_name", "left_semi")
    return kept.where(Q.breaks_raw_rule()).select(
        "file_name", "line_no", "report_date", "county_fips",
        Q.raw_rules_broken().alias("broken_rules"),
    )


@dataclass
class IngestReport:
    """Per-file verdicts and measurements of one ingest run."""

    acceptance: DataFrame
    quality: DataFrame
    outcome: DataFrame
    result: DataFrame
    updated_months: list | None = None
    check: dict | None = None


def ingest_summary(report: IngestReport) -> DataFrame:
    """One row summarising an ingest run: file verdicts, quality counts,
    upsert counts and the final row count."""
    acc = report.acceptance.agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status").isin("rejected_header", "rejected_rows")).alias("files_rejected"),
        F.count_if(F.col("status") == "missing").alias("files_missing"),
        F.count_if(F.col("status") == "empty").alias("files_empty"),
    )
    q = report.quality.agg(
        F.coalesce(F.sum("null_key_cells"), F.lit(0)).alias("null_key_cells"),
        F.coalesce(F.sum("negative_cells"), F.lit(0)).alias("negative_cells"),
        F.coalesce(F.sum("duplicate_lines"), F.lit(0)).alias("duplicate_lines"),
    )
    o = report.outcome.agg(
        F.coalesce(F.sum("kept_lines"), F.lit(0)).alias("lines_upserted"),
        F.coalesce(F.sum("inserted"), F.lit(0)).alias("rows_inserted"),
        F.coalesce(F.sum("updated"), F.lit(0)).alias("rows_updated"),
    )
    r = report.result.agg(F.count(F.lit(1)).alias("final_rows"))
    # Four one-row aggregates side by side: an equi join on a constant key.
    row = acc.withColumn("_k", F.lit(1))
    for part in (q, o, r):
        row = row.join(F.broadcast(part.withColumn("_k", F.lit(1))), "_k")
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in (
            "files_loaded", "files_rejected", "files_missing", "files_empty",
            "null_key_cells", "negative_cells", "duplicate_lines",
            "lines_upserted", "rows_inserted", "rows_updated", "final_rows",
        )]
    )


def build_ingest_report(raw: DataFrame, manifest: DataFrame, lines: DataFrame) -> IngestReport:
    """All per-file results of an ingest run, lazily.  The feed is parsed
    and reduced to kept lines by one shared subplan."""
    parsed = FD.parse_feed_lines(lines)
    kept = kept_lines(parsed)
    return IngestReport(
        acceptance=feed_file_acceptance(manifest, lines, kept),
        quality=Q.feed_quality(parsed),
        outcome=upsert_outcome_by_file(raw, manifest, lines, kept),
        result=ingest_feed_files(raw, manifest, lines, kept),
    )
