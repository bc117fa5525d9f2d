"""What a county's whole history tells: corrected series, hotspot episodes,
unusual fatality rates, and coverage over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmetrics import schema as S
from panelmetrics.functions import exprs as X

#: Days without a listing after which a hotspot episode is over.
EPISODE_GAP = 7


def corrected_case_series(raw: DataFrame) -> DataFrame:
    """Daily new cases that never fall below zero.

    A total lower than earlier ones corrects them: each day's corrected total is
    the least total from that day on.  Rows without a total, reset to 0 or
    flagged as anomalous are no readings and correct nothing.
    """
    total = F.col("positive_total")
    in_span = F.col("report_date").between(F.lit(S.RAW_PARTITION_FIRST), F.lit(S.RAW_PARTITION_LAST))
    readings = raw.where(in_span & (total > 0) & ~X.anomaly_flag(F.col("death_total"), total))
    days = Window.partitionBy("county_fips").orderBy("report_date")
    least = F.min(total).over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    corrected = readings.select("report_date", "county_fips", "positive_total", least.alias("corrected_total"))
    before = F.coalesce(F.lag("corrected_total").over(days), F.lit(0))
    return corrected.select(
        "report_date", "county_fips", "corrected_total",
        (F.col("corrected_total") - before).alias("new_cases"),
        (total - F.col("corrected_total")).alias("correction"),
    )


def hotspot_episodes(counties: DataFrame) -> DataFrame:
    """Runs of dates on which a county stands in the county metric table, each
    at most ``EPISODE_GAP`` days after the one before.

    An episode is ``ongoing`` if it ended less than that many days before the
    table's latest date.
    """
    days = Window.partitionBy("county_fips").orderBy("metric_date")
    gap = F.datediff("metric_date", F.lag("metric_date").over(days))
    starts = counties.withColumn("begins", F.when(gap <= EPISODE_GAP, 0).otherwise(1))
    numbered = starts.withColumn("episode", F.sum("begins").over(days))
    peak = F.max(F.struct("new_cases", (-F.unix_date("metric_date")).alias("earliest")))
    found = numbered.groupBy("county_fips", "episode").agg(
        F.min("metric_date").alias("start_date"),
        F.max("metric_date").alias("end_date"),
        F.count("*").cast("int").alias("days_listed"),
        F.sum("new_cases").alias("new_cases"),
        peak.alias("peak"),
        F.count_if(F.col("trend_direction") == "increasing").cast("int").alias("rising_days"),
    )
    latest = counties.select(F.max("metric_date")).scalar()
    return found.select(
        "county_fips", "start_date", "end_date", "days_listed", "new_cases",
        F.col("peak.new_cases").alias("peak_new_cases"), F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"),
        "rising_days", (F.datediff(latest, "end_date") < EPISODE_GAP).alias("ongoing"),
    )


def daily_rate_spread(staging: DataFrame) -> DataFrame:
    """Exact box-plot figures of the county fatality rates of every date.

    Rates have two decimals, so a date has at most some ten thousand different
    ones: they are counted, and the quartiles are read off the counts.  No task
    sorts the counties of a date.  Quartiles are interpolated between the rows
    around position ``(rows - 1) * p``, which gives quarters of a hundredth.
    """
    rates = staging.groupBy("report_date", X.hundredths(F.col("case_fatality_rate")).cast("long").alias("rate")).agg(F.count("*").alias("n"))
    by_rate = Window.partitionBy("report_date").orderBy("rate")
    counted = rates.withColumns({"upto": F.sum("n").over(by_rate), "after": F.lead("rate").over(by_rate), "total": F.sum("n").over(Window.partitionBy("report_date"))})
    figures = [F.min("rate").alias("least"), F.max("rate").alias("greatest")]
    for quarter, name in ((1, "q1"), (2, "median"), (3, "q3")):
        position = (F.col("total") - 1) * quarter
        row, part = F.floor(position / 4), position % 4
        here = (F.col("upto") > row) & (F.col("upto") - F.col("n") <= row)
        # The next row has the same rate unless this was the last one with it.
        above = F.when(F.col("upto") > row + 1, F.col("rate")).otherwise(F.coalesce("after", "rate"))
        value = F.col("rate") * 4 + part * (above - F.col("rate"))
        figures.append(F.max(F.when(here, value)).alias(name))
    found = counted.groupBy("report_date").agg(*figures)
    exact = [(F.col(c).cast("decimal(12,0)") / d).cast("decimal(12,4)").alias(c) for c, d in (("least", 100), ("q1", 400), ("median", 400), ("q3", 400), ("greatest", 100))]
    return found.select("report_date", *exact, X.month_start(F.col("report_date")).alias(S.PARTITION_COLUMN))


def fatality_rate_outliers(staging: DataFrame, spread: DataFrame) -> DataFrame:
    """How often each county's rate lies outside the whiskers of its date's box
    plot, 1.5 times the box's height beyond the box, and where it lay last."""
    rate, reach = F.col("case_fatality_rate"), (F.col("q3") - F.col("q1")) * F.lit(1.5).cast("decimal(2,1)")
    boxes = spread.select("report_date", "q1", "q3")
    position = F.when(rate > F.col("q3") + reach, "high").when(rate < F.col("q1") - reach, "low").otherwise("inside")
    placed = staging.join(boxes, "report_date").select("county_fips", "report_date", position.alias("position"))
    return placed.groupBy("county_fips").agg(
        F.count("*").cast("int").alias("days_reported"),
        F.count_if(F.col("position") == "high").cast("int").alias("days_high"),
        F.count_if(F.col("position") == "low").cast("int").alias("days_low"),
        F.max("report_date").alias("last_date"),
        F.max_by("position", "report_date").alias("last_position"),
    )


def daily_coverage(staging: DataFrame) -> DataFrame:
    """Which counties reported on which dates: one row per county, state name
    and month, with a bit for each day.  It is about a thirtieth of staging."""
    day = F.expr("shiftleft(1, dayofmonth(report_date) - 1)")
    return staging.groupBy(X.month_start(F.col("report_date")).alias(S.PARTITION_COLUMN), "state_name", "county_fips").agg(F.bit_or(day).alias("days"))


def reporting_in_range(coverage: DataFrame, start, end) -> DataFrame:
    """Distinct counties and states with a row from ``start`` to ``end``."""
    month = F.col(S.PARTITION_COLUMN)
    first = F.greatest(F.datediff(F.lit(start), month), F.lit(0))
    last = F.least(F.datediff(F.lit(end), month), F.lit(30))
    wanted = F.expr("shiftleft(1L, last + 1) - shiftleft(1L, first)")
    near = coverage.where(month.between(F.trunc(F.lit(start), "month"), F.lit(end))).withColumns({"first": first, "last": last})
    return near.where(F.col("days").cast("long").bitwiseAND(wanted) != 0).agg(*_distinct_reporters())


def _distinct_reporters():
    return F.count_distinct("county_fips").alias("counties_reporting"), F.count_distinct("state_name").alias("states_reporting")


def coverage_by_period(coverage: DataFrame) -> DataFrame:
    """Distinct counties and states of each month, quarter, year, and overall,
    where ``period_start`` is the first date of all."""
    month = F.col(S.PARTITION_COLUMN)
    calendar = [F.struct(F.lit(p).alias("period_type"), F.trunc(month, p).alias("period_start")) for p in ("month", "quarter", "year")]
    lowest_bit = F.col("days").bitwiseAND(-F.col("days"))
    first = coverage.select(F.min(F.date_add(month, F.length(F.bin(lowest_bit)) - 1))).scalar()
    periods = F.array(*calendar, F.struct(F.lit("all").alias("period_type"), first.alias("period_start")))
    each = coverage.select("county_fips", "state_name", F.explode(periods).alias("period"))
    return each.groupBy("period").agg(*_distinct_reporters()).select("period.*", "counties_reporting", "states_reporting")
