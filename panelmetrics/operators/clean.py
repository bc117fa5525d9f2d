"""Raw -> staging: defaults, clamps, fatality rate, anomaly flag and rules.

Everything derived from a raw row is computed in one ``select`` from the raw
values (the rate and the flag read the uncleaned totals), so the whole
cleaning step is a single projection fused into the Parquet scan's codegen
stage.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X

# Bits of a staging id below those of its month, and those that count a task's rows.
_ID_MONTH_BITS, _ID_ROW_BITS = 46, 28
# Bits that count a task's rows in Spark's own increasing ids.
_SPARK_ROW_BITS = 33

# Staging rules, in reporting order: (name, predicate that is true when broken).
# A rule that evaluates to null passes, as an SQL CHECK constraint does.
RATE_RULE = "rate_out_of_range"


def _staging_rules() -> list[tuple[str, Column]]:
    rules = [(RATE_RULE, ~F.col("_rate").between(0, 100))]
    for column, limit in S.STAGING_LENGTHS.items():
        rules.append((f"{column}_too_long", F.char_length(F.col(column)) > limit))
    return rules


def month_slice(df: DataFrame, first_month: _dt.date, last_month: _dt.date,
                date_col: str = "report_date") -> DataFrame:
    """Rows whose date lies in the calendar months ``first_month`` to
    ``last_month`` (half-open on the month after the last).

    When the frame carries the ``report_month`` partition column the same
    bounds are applied to it too, so a partitioned table prunes partitions
    instead of scanning them.  Months outside the raw layer's own partitions
    lie in its catch-all partition, which is then read as well.
    """
    first = _dt.date(first_month.year, first_month.month, 1)
    last = _dt.date(last_month.year, last_month.month, 1)
    after = (last.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    cond = (F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after))
    if S.PARTITION_COLUMN in df.columns:
        month = F.col(S.PARTITION_COLUMN)
        listed = month.between(F.lit(first), F.lit(last))
        if first < S.RAW_PARTITION_FIRST or last > S.RAW_PARTITION_LAST:
            listed = listed | month.isNull()
        cond = cond & listed
    return df.where(cond)


def date_range_slice(df: DataFrame, start: _dt.date, end: _dt.date,
                     date_col: str = "metric_date") -> DataFrame:
    """Rows with ``start <= date <= end``; also prunes month partitions."""
    cond = F.col(date_col).between(F.lit(start), F.lit(end))
    if S.PARTITION_COLUMN in df.columns:
        cond = cond & F.col(S.PARTITION_COLUMN).between(
            F.lit(_dt.date(start.year, start.month, 1)), F.lit(end))
    return df.where(cond)


def drop_null_keys(df: DataFrame, key=S.KEY) -> DataFrame:
    """Rows whose key columns are all non-null."""
    return df.dropna(subset=list(key))


def clean_rows(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Cleaned staging values of each raw row, plus ``_rate``, the unclamped
    fatality rate, and ``report_month``.

    Null names become 'Unknown', null daily counts 0 (negative corrections
    stay), null or negative totals 0.  Rate and anomaly flag are computed
    from the raw totals.
    """
    processed = now if now is not None else F.localtimestamp()
    cases, deaths = F.col("positive_total"), F.col("death_total")
    rate = X.fatality_rate_unchecked(deaths, cases)
    return raw.select(
        F.col("report_date"),
        F.col("county_fips"),
        F.coalesce("county_name", F.lit(S.UNKNOWN)).alias("county_name"),
        F.coalesce("state_name", F.lit(S.UNKNOWN)).alias("state_name"),
        F.coalesce("positive_new_cases", F.lit(0)).cast("int").alias("positive_new_cases"),
        F.greatest(F.coalesce(cases, F.lit(0)), F.lit(0)).cast("int").alias("positive_total"),
        F.coalesce("death_new_count", F.lit(0)).cast("int").alias("death_new_count"),
        F.greatest(F.coalesce(deaths, F.lit(0)), F.lit(0)).cast("int").alias("death_total"),
        rate.alias("_rate"),
        X.anomaly_flag(deaths, cases).alias("is_anomaly"),
        F.col("data_source"),
        processed.cast("timestamp_ntz").alias("processed_at"),
        F.col("ingested_at").cast("timestamp_ntz").alias("raw_ingested_at"),
        X.month_start(F.col("report_date")).alias(S.PARTITION_COLUMN),
    )


def broken_rules() -> Column:
    """Array of the staging rules a cleaned row breaks, in rule order."""
    return F.array_compact(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in _staging_rules()])
    )


def any_rule_broken() -> Column:
    """True when a cleaned row breaks at least one staging rule."""
    cond = None
    for _, pred in _staging_rules():
        p = F.coalesce(pred, F.lit(False))
        cond = p if cond is None else cond | p
    return cond


def with_surrogate_id(df: DataFrame) -> DataFrame:
    """Add ``id``, unique among all staged rows.

    It packs the report month, the task that cleans the row and the row's place
    there, so no rows have to be brought together.  Months are staged whole,
    which keeps ids of different runs apart.
    """
    place = F.monotonically_increasing_id()
    month = F.year("report_date").cast("long") * 12 + F.month("report_date")
    task, row = F.shiftright(place, _SPARK_ROW_BITS), place.bitwiseAND(F.lit(2**_SPARK_ROW_BITS - 1))
    return df.withColumn("id", month * 2**_ID_MONTH_BITS + task * 2**_ID_ROW_BITS + row)


STAGING_COLUMNS = [f.name for f in S.STAGING_SCHEMA.fields]


@dataclass
class StagingResult:
    """Staged rows, plus the rows that broke a rule and the months left out.

    ``staged`` carries the staging columns and ``report_month``.
    ``rejected`` has one row per breaking row with its ``broken_rules`` and
    unclamped rate.  ``left_out_months`` lists months dropped whole (empty in
    quarantine mode).  ``month_status`` has one row per month with raw rows:
    its row count and breaking rows, a cheap query that tells which months
    will have staging rows.
    """

    staged: DataFrame
    rejected: DataFrame
    left_out_months: DataFrame
    month_status: DataFrame
    left_out: list | None = None


def build_staging(
    raw: DataFrame,
    first_month: _dt.date = S.DEFAULT_FIRST_MONTH,
    last_month: _dt.date = S.DEFAULT_LAST_MONTH,
    now: Column | None = None,
    on_violation: str = "exclude_month",
) -> StagingResult:
    """Clean raw rows of the months ``first_month``..``last_month`` into staging.

    ``on_violation='exclude_month'`` (the default) leaves out whole every
    month holding a row that breaks a staging rule, as a failed monthly
    transaction would; ``'quarantine'`` sets only the breaking rows aside.

    The set of bad months is bounded by the calendar, so it is broadcast.
    """
    if on_violation not in ("exclude_month", "quarantine"):
        raise ValueError("on_violation must be 'exclude_month' or 'quarantine'")
    sliced = drop_null_keys(month_slice(raw, first_month, last_month))
    cleaned = clean_rows(sliced, now).withColumn("_broken", any_rule_broken())
    rejected = cleaned.where("_broken").select(
        "report_date",
        "county_fips",
        broken_rules().alias("broken_rules"),
        F.col("_rate").alias("case_fatality_rate"),
        S.PARTITION_COLUMN,
    )
    if on_violation == "quarantine":
        kept = cleaned.where(~F.col("_broken"))
        left_out = rejected.select(S.PARTITION_COLUMN).limit(0)
    else:
        left_out = cleaned.where("_broken").select(S.PARTITION_COLUMN).distinct()
        kept = cleaned.join(F.broadcast(left_out), S.PARTITION_COLUMN, "left_anti")
    staged = with_surrogate_id(
        kept.withColumn("case_fatality_rate", F.col("_rate").cast("decimal(5,2)"))
    ).select(*STAGING_COLUMNS, S.PARTITION_COLUMN)
    status = cleaned.groupBy(S.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_broken").alias("broken_rows")
    )
    return StagingResult(staged=staged, rejected=rejected, left_out_months=left_out,
                         month_status=status)


def staging_rows(raw: DataFrame, first_month: _dt.date = S.DEFAULT_FIRST_MONTH,
                 last_month: _dt.date = S.DEFAULT_LAST_MONTH,
                 now: Column | None = None) -> DataFrame:
    """Shortcut: the staged rows of :func:`build_staging` in default mode."""
    return build_staging(raw, first_month, last_month, now=now).staged


def rename_project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the mapped columns only, renamed, in the mapping's order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def dedupe_keep_last(df: DataFrame, key, order) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    A ``max_by`` aggregate, so copies of a key are combined on the map side
    before the shuffle (a key holding a third of all rows is no hot spot).
    ``order`` should be unique within a key; ties keep any one of the tied
    rows.
    """
    key = list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    values = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*values), order_col).alias("_last"))
        .select(*key, "_last.*")
    )
