"""Faulty deliveries taken back out of the layers, as if they had never come."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X
from panelmetrics.plans import ingest as IG
from panelmetrics.plans import refresh
from panelmetrics.plans.layers import LayerStore, with_partition
from panelmetrics.sources.feed import parse_feed_lines

log = logging.getLogger(__name__)

KEY = list(S.KEY)


def changed_rows(keys: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose row differs in any column, null being equal to null: the row
    afterwards and ``change``, 'removed' (the row is gone) or 'restored'."""
    values = [c for c in IG.RAW_COLUMNS if c not in KEY]
    old, new = (df.select(*KEY, F.struct(*values).alias(name)) for df, name in ((before, "old"), (after, "new")))
    joined = keys.join(old, KEY, "left").join(new, KEY, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("new").isNull(), "removed").otherwise("restored")
    return joined.select(*KEY, change.alias("change"), "new.*")


def withdraw_files(store: LayerStore, manifest: DataFrame, lines: DataFrame, withdrawn: Column, base: int,
                   first: _dt.date = S.DEFAULT_FIRST_MONTH, last: _dt.date = S.DEFAULT_LAST_MONTH) -> DataFrame:
    """Undo the feed files for which ``withdrawn`` holds, and return the raw
    rows that this changes, as ``changed_rows`` does.

    ``base`` is the number of the raw table's last write before the feed.  The
    keys that the withdrawn files loaded are built anew from that write and
    from the files that stay, in delivery order; all other rows stay as they
    are.  The raw table changes as one unit, then staging and metrics are
    rebuilt for the months of changed rows between ``first`` and ``last``.  A
    second run finds nothing to change.
    """
    withdrawn = F.coalesce(withdrawn, F.lit(False))
    gone, rest = manifest.where(withdrawn), manifest.where(~withdrawn)
    kept = refresh.materialise(store, IG.kept_lines(parse_feed_lines(lines)), "kept")
    for row in IG.feed_file_acceptance(gone, lines, kept).groupBy("status").count().collect():
        log.warning("feed files withdrawn, %s before: %d", row["status"], row["count"])
    keys = IG.loadable_kept_lines(gone, lines, kept).select(*KEY).distinct()
    keys = refresh.materialise(store, with_partition(keys, "raw", "case_counts"), "keys")

    months = keys.select(S.PARTITION_COLUMN).distinct()
    keys = keys.drop(S.PARTITION_COLUMN)
    original = store.read_months("raw", "case_counts", months, at=base).join(keys, KEY, "left_semi")
    rebuilt = IG.merge_measures(original, IG.feed_updates(rest, lines, kept).join(keys, KEY, "left_semi"))
    rebuilt = refresh.materialise(store, with_partition(rebuilt, "raw", "case_counts"), "rebuilt")
    stored = store.read_months("raw", "case_counts", months)
    changes = refresh.materialise(store, changed_rows(keys, stored, rebuilt), "changes")

    days = {r[0] for r in changes.select(X.month_start(F.col("report_date"))).distinct().collect()}  # one per month
    if days:
        rows = stored.join(keys, KEY, "left_anti").unionByName(rebuilt.select(*stored.columns))
        store.write_months("raw", "case_counts", rows, emptied=[r[0] for r in months.collect()])
    spanned = sorted(days & set(refresh.month_list(first, last)))
    if spanned:
        refresh.restage(store, spanned)
        refresh.run_metrics(store, spanned, mode="replace")
    return changes
