"""Quality checks: feed measurements, raw and staging rules, post-load and
per-month staging reports.

Every check is one aggregation (Spark pre-aggregates on the map side), and
only one-row results ever reach the driver, when a job asks for a verdict.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X

log = logging.getLogger(__name__)

# Warning thresholds of the feed measurements (percent, strict).
NULL_WARN_PCT = 10
NEGATIVE_WARN_PCT = 5
ANOMALY_WARN_PCT = 10


def raw_rules() -> list[tuple[str, Column]]:
    """Raw layer rules, in reporting order: (name, predicate true when broken)."""
    return [
        ("state_name_null", F.col("state_name").isNull()),
        ("positive_total_negative", F.col("positive_total") < 0),
        ("death_total_negative", F.col("death_total") < 0),
    ]


def raw_rules_broken() -> Column:
    """Array of the raw rules a parsed line breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(p, F.lit(n)) for n, p in raw_rules()]))


def breaks_raw_rule() -> Column:
    """True when a parsed line breaks at least one raw rule."""
    cond = None
    for _, p in raw_rules():
        p = F.coalesce(p, F.lit(False))
        cond = p if cond is None else cond | p
    return cond


def _pct_above(count: Column, denominator: Column, pct: int) -> Column:
    """Exact test count / denominator × 100 > pct, in integers."""
    return count.cast("long") * 100 > denominator.cast("long") * pct


def feed_quality(lines: DataFrame, by=("file_name",)) -> DataFrame:
    """Measurements of parsed feed lines before cleaning, per group ``by``.

    Null key *cells* and negative daily *cells* are counted (so one line can
    add two), percentages divide by twice the lines, and duplicates are lines
    minus distinct (report_date, county_fips) pairs with nulls counted as
    equal values.  Exact repeats count as separate lines.
    """
    by = list(by)
    per_key = lines.groupBy(*by, "report_date", "county_fips").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("positive_new_cases") < 0).alias("_neg_c"),
        F.count_if(F.col("death_new_count") < 0).alias("_neg_d"),
    )
    agg = per_key.groupBy(*by).agg(
        F.sum("_n").alias("lines"),
        (
            F.sum(F.when(F.col("report_date").isNull(), F.col("_n")).otherwise(0))
            + F.sum(F.when(F.col("county_fips").isNull(), F.col("_n")).otherwise(0))
        ).alias("null_key_cells"),
        (F.sum("_neg_c") + F.sum("_neg_d")).alias("negative_cells"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_lines"),
    )
    cells = F.col("lines") * 2
    return agg.select(
        *by,
        F.col("lines").cast("long"),
        F.col("null_key_cells").cast("long"),
        F.col("negative_cells").cast("long"),
        F.col("duplicate_lines").cast("long"),
        X.ratio(F.col("null_key_cells") * 100, cells, precision=5).alias("null_pct"),
        X.ratio(F.col("negative_cells") * 100, cells, precision=5).alias("negative_pct"),
        _pct_above(F.col("null_key_cells"), cells, NULL_WARN_PCT).alias("null_warning"),
        _pct_above(F.col("negative_cells"), cells, NEGATIVE_WARN_PCT).alias("negative_warning"),
    )


def post_load_check(raw: DataFrame) -> DataFrame:
    """Row count, rows with a null key part and the report date range."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("report_date").isNull() | F.col("county_fips").isNull()).alias(
            "null_key_rows"
        ),
        F.min("report_date").alias("min_report_date"),
        F.max("report_date").alias("max_report_date"),
    )


def verify_load(check: DataFrame) -> dict:
    """Run a :func:`post_load_check`: fail on an empty table, warn on null keys."""
    row = check.first().asDict()
    if not row["row_count"]:
        raise RuntimeError("post-load check: the raw table is empty")
    if row["null_key_rows"]:
        log.warning("post-load check: %d rows with a null key part", row["null_key_rows"])
    return row


def calendar_months(spark: SparkSession, first: _dt.date, last: _dt.date) -> DataFrame:
    """One row per calendar month from ``first`` to ``last`` (``report_month``)."""
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(_dt.date(first.year, first.month, 1)),
                F.lit(_dt.date(last.year, last.month, 1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias(S.PARTITION_COLUMN)
    )


def staging_month_stats(staging: DataFrame, months: DataFrame) -> DataFrame:
    """Per month of ``months``: rows, anomalies, mean CFR and new counts;
    an empty month has zeros and ``empty_warning``."""
    per = staging.groupBy(S.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
        X.mean_of_rates(F.col("case_fatality_rate")).alias("avg_case_fatality_rate"),
        F.sum(F.col("positive_new_cases").cast("long")).alias("new_cases"),
        F.sum(F.col("death_new_count").cast("long")).alias("new_deaths"),
    )
    out = months.join(per, S.PARTITION_COLUMN, "left")
    return out.select(
        S.PARTITION_COLUMN,
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"),
        F.coalesce("avg_case_fatality_rate", F.lit(0).cast("decimal(5,2)")).alias(
            "avg_case_fatality_rate"
        ),
        F.coalesce("new_cases", F.lit(0)).cast("long").alias("new_cases"),
        F.coalesce("new_deaths", F.lit(0)).cast("long").alias("new_deaths"),
        F.col("row_count").isNull().alias("empty_warning"),
    )


def consistency_check(staging: DataFrame) -> DataFrame:
    """Rows with cumulative deaths above cumulative cases over the whole table."""
    n = F.count_if(F.col("death_total") > F.col("positive_total"))
    return staging.agg(n.alias("rows_deaths_above_cases")).select(
        "rows_deaths_above_cases",
        (F.col("rows_deaths_above_cases") > 0).alias("warning"),
    )


def anomaly_rate_by_month(staging: DataFrame, months: DataFrame) -> DataFrame:
    """Percent of each month's rows flagged anomalous (0 when empty), with a
    warning above 10 percent."""
    per = staging.groupBy(S.PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("is_anomaly").alias("_a")
    )
    out = months.join(per, S.PARTITION_COLUMN, "left")
    n, a = F.coalesce("_n", F.lit(0)), F.coalesce("_a", F.lit(0))
    return out.select(
        S.PARTITION_COLUMN,
        F.when(n > 0, X.ratio(a * 100, n, precision=5))
        .otherwise(F.lit(0).cast("decimal(5,2)"))
        .alias("anomaly_pct"),
        F.when(n > 0, _pct_above(a, n, ANOMALY_WARN_PCT)).otherwise(False).alias("warning"),
    )


def anomalous_rows(staging: DataFrame) -> DataFrame:
    """Staged rows flagged anomalous, for review."""
    return staging.where("is_anomaly").select(
        "report_date", "county_fips", "state_name", "county_name",
        "positive_total", "death_total", "case_fatality_rate",
    )


def layer_row_reconciliation(raw: DataFrame, staging: DataFrame, months: DataFrame) -> DataFrame:
    """Raw against staging row counts per month: 'ok', 'left_out' or 'mismatch'."""
    raw_n = raw.groupBy(X.month_start(F.col("report_date")).alias(S.PARTITION_COLUMN)).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    st_n = staging.groupBy(S.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("staging_rows"))
    out = months.join(raw_n, S.PARTITION_COLUMN, "left").join(st_n, S.PARTITION_COLUMN, "left")
    r = F.coalesce("raw_rows", F.lit(0)).cast("long")
    s = F.coalesce("staging_rows", F.lit(0)).cast("long")
    return out.select(
        S.PARTITION_COLUMN,
        r.alias("raw_rows"),
        s.alias("staging_rows"),
        F.when(r == s, "ok").when((s == 0) & (r > 0), "left_out").otherwise("mismatch").alias(
            "status"
        ),
    )


def state_national_reconciliation(national: DataFrame, states: DataFrame) -> DataFrame:
    """National value minus the sum of the date's state rows, per date."""
    sums = states.groupBy("metric_date").agg(
        F.sum("new_cases").alias("_nc"),
        F.sum("new_deaths").alias("_nd"),
        F.sum("cumulative_cases").alias("_cc"),
        F.sum("cumulative_deaths").alias("_cd"),
        F.sum("counties_count").alias("_n"),
    )
    out = national.join(sums, "metric_date", "left")

    def diff(a: str, b: str) -> Column:
        return (F.col(a) - F.coalesce(F.col(b), F.lit(0))).cast("long")

    return out.select(
        "metric_date",
        diff("new_cases_total", "_nc").alias("new_cases_diff"),
        diff("new_deaths_total", "_nd").alias("new_deaths_diff"),
        diff("cumulative_cases", "_cc").alias("cumulative_cases_diff"),
        diff("cumulative_deaths", "_cd").alias("cumulative_deaths_diff"),
        diff("counties_reporting", "_n").alias("counties_diff"),
    )


def daily_cfr_quartiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of county CFR per date, with exact min and max.

    ``percentile_approx`` keeps a bounded sketch per group, so a date with
    a very large number of rows never has to be sorted in one task.
    """
    rate = F.col("case_fatality_rate")
    q = F.percentile_approx(rate, [0.25, 0.5, 0.75], accuracy)
    return (
        staging.groupBy("report_date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.min(rate).alias("min_rate"),
             F.max(rate).alias("max_rate"))
        .select(
            "report_date",
            "n",
            F.col("_q")[0].cast("decimal(5,2)").alias("q25"),
            F.col("_q")[1].cast("decimal(5,2)").alias("q50"),
            F.col("_q")[2].cast("decimal(5,2)").alias("q75"),
            "min_rate",
            "max_rate",
        )
    )


class ConstraintViolation(RuntimeError):
    """Raised when a batch breaks a constraint and violations fail the batch."""


def enforce_constraints(df: DataFrame, rules: list[tuple[str, Column]], key=None,
                        on_violation: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Check not-null, range and length ``rules`` (name, predicate true when
    broken) and, with ``key``, uniqueness of the key.

    Returns ``(valid, rejected)``; ``rejected`` carries ``broken_rules``.
    With ``on_violation='fail'`` one bad row fails the whole batch before
    anything is written (a one-row check); ``'quarantine'`` returns both
    sides.  A rule that evaluates to null passes, as an SQL CHECK does.
    Duplicate keys are found with an aggregate joined back, not a window, so
    a key holding a third of all rows does not land in one task.
    """
    if on_violation not in ("fail", "quarantine"):
        raise ValueError("on_violation must be 'fail' or 'quarantine'")
    checks = [F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules]
    marked = df
    if key:
        key = list(key)
        dups = (
            df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
            .select(*key, F.lit(True).alias("_dup"))
        )
        marked = df.join(dups, key, "left")
        checks.append(F.when(F.col("_dup"), F.lit("duplicate_key")))
    marked = marked.withColumn("broken_rules", F.array_compact(F.array(*checks)))
    bad = F.size("broken_rules") > 0
    cols = df.columns
    valid = marked.where(~bad).select(*cols)
    rejected = marked.where(bad).select(*cols, "broken_rules")
    if on_violation == "fail" and not rejected.limit(1).isEmpty():
        example = rejected.first()
        raise ConstraintViolation(f"constraint broken: {example['broken_rules']} in {example}")
    return valid, rejected
