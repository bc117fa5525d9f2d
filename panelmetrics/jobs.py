"""Ready-made jobs: each takes a session and a data folder holding the
``raw_counts``, ``case_reports`` and ``feed_files`` tables and returns the
job's result as a DataFrame.

The dashboard jobs use the default dashboard parameters (date range
2021-01-20 to 2021-05-10, 20 hotspots, and so on); the operators they call
take those as arguments for other choices.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from panelmetrics import schema as S
from panelmetrics.operators import clean, history, metrics, revisions, views
from panelmetrics.sources import tables

log = logging.getLogger(__name__)

# Default dashboard parameters.
RANGE_START = _dt.date(2021, 1, 20)
RANGE_END = _dt.date(2021, 5, 10)
HOTSPOT_COUNT = 20
CHOSEN_STATES = ("Veloria", "veloria", "Deorñer")
EXECUTION_MONTH = _dt.date(2021, 3, 1)
# Deliveries taken back: from this date on, up to but without the second one.
WITHDRAWN_FROM, WITHDRAWN_TO = _dt.date(2022, 4, 1), _dt.date(2022, 5, 1)

# County metrics whose staging row is anomalous or whose raw counts are missing.
HOTSPOT_SOURCES = """
SELECT * FROM (
  SELECT m.metric_date, m.county_fips, m.new_cases, m.cumulative_cases,
         r.positive_new_cases AS raw_new_cases, r.positive_total AS raw_total,
         r.ingested_at AS raw_ingested_at,
         array_compact(array(
           CASE WHEN s.is_anomaly THEN 'anomalous' END,
           CASE WHEN r.positive_new_cases IS NULL THEN 'new_cases_missing' END,
           CASE WHEN r.positive_total IS NULL THEN 'total_missing' END,
           CASE WHEN r.death_new_count IS NULL THEN 'new_deaths_missing' END,
           CASE WHEN r.death_total IS NULL THEN 'death_total_missing' END)) AS reasons
  FROM {analytics_county_metrics} m
  JOIN {staging_case_counts} s ON s.report_date = m.metric_date AND s.county_fips = m.county_fips
  JOIN {raw_case_counts} r ON r.report_date = m.metric_date AND r.county_fips = m.county_fips)
WHERE size(reasons) > 0
"""


# ------------------------------------------------------------------ layers


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows cleaned from ``raw_counts`` for the default months."""
    return clean.staging_rows(tables.raw_counts(spark, data_dir))


# Metric tables computed in memory for the dashboard jobs.  They are not
# stored, so they carry no partition column for the views to prune on.


def _national(spark, data_dir):
    return metrics.daily_national_metrics(staged(spark, data_dir)).drop(S.PARTITION_COLUMN)


def _states(spark, data_dir):
    return metrics.state_metrics(staged(spark, data_dir)).drop(S.PARTITION_COLUMN)


def _counties(spark, data_dir):
    return metrics.county_metrics(staged(spark, data_dir)).drop(S.PARTITION_COLUMN)


def _drop_month(df: DataFrame) -> DataFrame:
    return df.drop(S.PARTITION_COLUMN)


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw_counts month by month into a fresh staging table (months
    breaking a rule left out, their breaking rows kept in the reject table)
    and return the stored staging rows."""
    from panelmetrics.plans import refresh

    store = _store(spark, "staging")
    refresh.stage_rows(store, tables.raw_counts(spark, data_dir))
    return _drop_month(store.read("staging", "case_counts"))


def _stored_metric(spark, data_dir, table, rows):
    from panelmetrics.plans.layers import with_partition

    store = _store(spark, table)
    store.upsert("analytics", table, with_partition(rows, "analytics", table))
    return _drop_month(store.read("analytics", table))


def daily_national_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one national metric row per staged date into a fresh national
    table and return the table."""
    return _stored_metric(spark, data_dir, "daily_national_metrics", _national(spark, data_dir))


def state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one metric row per staged date and state into a fresh state
    table and return the table."""
    return _stored_metric(spark, data_dir, "state_metrics", _states(spark, data_dir))


def county_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each date's top 100 counties (ties included, with averages and
    trends) into a fresh county table and return the table."""
    return _stored_metric(spark, data_dir, "county_metrics", _counties(spark, data_dir))


def national_metrics_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """National averages and growth with windows that span month boundaries."""
    return metrics.daily_national_metrics(staged(spark, data_dir), window_scope="continuous").select(
        "metric_date", "cases_7day_avg", "deaths_7day_avg", "cases_growth_rate", "deaths_growth_rate"
    )


def county_metrics_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """County metrics with windows that span month boundaries."""
    return _drop_month(metrics.county_metrics(staged(spark, data_dir), window_scope="continuous"))


def national_metrics_excluding_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """National metrics over non-anomalous rows; quality still over all rows."""
    return _drop_month(
        metrics.daily_national_metrics(staged(spark, data_dir), exclude_anomalies=True)
    ).drop("created_at")


# --------------------------------------------------------------- dashboard


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.date_bounds(_national(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.overview_kpis(_national(spark, data_dir), RANGE_START, RANGE_END)


def states_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.states_in_range(_states(spark, data_dir), RANGE_START, RANGE_END)


def counties_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.counties_in_range(_counties(spark, data_dir), RANGE_START, RANGE_END)


def top_states_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_states_latest(_states(spark, data_dir))


def top_counties_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_counties_latest(_counties(spark, data_dir))


def trailing_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.trailing_days(_national(spark, data_dir), 30)


def national_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.national_series(_national(spark, data_dir), RANGE_START, RANGE_END)


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.national_kpis(views.national_series(_national(spark, data_dir), RANGE_START, RANGE_END))


def state_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.state_list(_states(spark, data_dir))


def state_series_default_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.state_series(_states(spark, data_dir), RANGE_START, RANGE_END)


def state_series_for_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.state_series(_states(spark, data_dir), RANGE_START, RANGE_END, names=CHOSEN_STATES)


def selection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.selection_ranking(state_series_default_top10(spark, data_dir))


def cfr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.cfr_distribution(state_series_default_top10(spark, data_dir))


def county_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.county_hotspots(_counties(spark, data_dir), n=HOTSPOT_COUNT)


def county_hotspots_increasing(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.county_hotspots(_counties(spark, data_dir), trend="Increasing", n=HOTSPOT_COUNT)


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.hotspot_summary(county_hotspots(spark, data_dir))


def hotspots_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.hotspots_by_state(county_hotspots(spark, data_dir))


def trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.trend_distribution(county_hotspots(spark, data_dir))


def metric_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staged(spark, data_dir)
    return views.table_summary(
        {
            "daily_national_metrics": metrics.daily_national_metrics(st),
            "state_metrics": metrics.state_metrics(st),
            "county_metrics": metrics.county_metrics(st),
        }
    )


# ------------------------------------------------------------ staging checks


def _months(spark):
    from panelmetrics.operators import quality

    return quality.calendar_months(spark, S.DEFAULT_FIRST_MONTH, S.DEFAULT_LAST_MONTH)


def staging_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.staging_month_stats(staged(spark, data_dir), _months(spark))


def staging_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.consistency_check(staged(spark, data_dir))


def anomaly_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.anomaly_rate_by_month(staged(spark, data_dir), _months(spark))


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.anomalous_rows(staged(spark, data_dir))


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.layer_row_reconciliation(
        tables.raw_counts(spark, data_dir), staged(spark, data_dir), _months(spark)
    )


def state_national_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    st = staged(spark, data_dir)
    return quality.state_national_reconciliation(
        metrics.daily_national_metrics(st), metrics.state_metrics(st)
    )


def daily_cfr_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality

    return quality.daily_cfr_quartiles(staged(spark, data_dir))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every month row by row: valid rows go to staging, rows breaking
    a rule to the reject table, which is returned."""
    from panelmetrics.plans import refresh

    store = _store(spark, "quarantine")
    refresh.stage_rows(store, tables.raw_counts(spark, data_dir), on_violation="quarantine")
    return _drop_month(refresh.read_rejects(store))


# ----------------------------------------------------------------- feeds


def _feed(spark, data_dir):
    return tables.feed_files(spark, data_dir), tables.case_reports(spark, data_dir)


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.sources import feed

    return feed.parse_feed_lines(tables.case_reports(spark, data_dir))


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.sources import feed

    manifest, lines = _feed(spark, data_dir)
    feed.assert_some_file_present(manifest)
    return feed.feed_manifest(manifest, lines)


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import quality
    from panelmetrics.sources import feed

    return quality.feed_quality(feed.parse_feed_lines(tables.case_reports(spark, data_dir)))


def feed_file_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.plans import ingest

    return ingest.feed_file_acceptance(*_feed(spark, data_dir)).drop("delivered_at")


def raw_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.plans import ingest

    return ingest.raw_rule_violations(*_feed(spark, data_dir))


def latest_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.plans import ingest

    return ingest.latest_feed_rows(*_feed(spark, data_dir))


def upsert_outcome_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.plans import ingest

    return ingest.upsert_outcome_by_file(tables.raw_counts(spark, data_dir), *_feed(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.plans import ingest

    report = ingest.build_ingest_report(tables.raw_counts(spark, data_dir), *_feed(spark, data_dir))
    return ingest.ingest_summary(report)


# -------------------------------------------------------------- profiling


def _parsed(spark, data_dir):
    from panelmetrics.sources import feed

    return feed.parse_feed_lines(tables.case_reports(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import profile

    return profile.column_profile(_parsed(spark, data_dir), list(S.FEED_COLUMNS.values()))


def composite_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import profile

    return profile.composite_key_check(_parsed(spark, data_dir))


def key_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    from panelmetrics.operators import profile

    return profile.key_recommendation(_parsed(spark, data_dir))


def profile_first_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` feed lines in load order (files absent from the
    manifest last), parsed."""
    from pyspark.sql import functions as F

    from panelmetrics.operators import profile
    from panelmetrics.sources import feed

    manifest, lines = _feed(spark, data_dir)
    with_order = lines.join(manifest.select("file_name", "delivered_at"), "file_name", "left")
    order = [F.col("delivered_at").isNull(), F.col("delivered_at"), F.col("file_name"),
             F.col("line_no")]
    sample = profile.profile_sample(with_order, order, n)
    return feed.parse_feed_lines(sample)


# ------------------------------------------------------------ stored layers


def _store(spark, label):
    from panelmetrics.plans.layers import LayerStore
    from panelmetrics.session import fresh_root

    return LayerStore(spark, fresh_root(spark, label))


def _ingested_store(spark, data_dir, label):
    from panelmetrics.plans import refresh

    store = _store(spark, label)
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    manifest, lines = _feed(spark, data_dir)
    report = refresh.ingest_into_raw(store, manifest, lines)
    return store, report


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_counts into a fresh raw layer, apply every accepted feed file
    in delivery order, verify the load, and return the stored raw table."""
    _, report = _ingested_store(spark, data_dir, "ingest")
    return report.result


def post_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post-load check of the raw layer after the feed is ingested."""
    from panelmetrics.operators import quality

    _, report = _ingested_store(spark, data_dir, "postload")
    return quality.post_load_check(report.result)


def raw_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw_counts into month partitions (plus the catch-all) and count
    the rows of each stored partition."""
    from pyspark.sql import functions as F

    from panelmetrics.plans import refresh

    store = _store(spark, "rawparts")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    return (
        store.read("raw", "case_counts")
        .groupBy(S.PARTITION_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _backfilled_store(spark, data_dir, label):
    from panelmetrics.plans import refresh

    store = _store(spark, label)
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    refresh.backfill(store, S.DEFAULT_FIRST_MONTH, S.DEFAULT_LAST_MONTH)
    return store


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2020-01..2022-07 from raw_counts into empty tables and count
    the rows of each table per month."""
    from panelmetrics.plans import refresh

    return refresh.table_month_counts(_backfilled_store(spark, data_dir, "backfill"))


def restage_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every month, then rerun staging for 2021-03 alone and return
    that month's rows afterwards."""
    from pyspark.sql import functions as F

    from panelmetrics.plans import refresh

    store = _store(spark, "restage")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    refresh.restage(store, refresh.month_list(S.DEFAULT_FIRST_MONTH, S.DEFAULT_LAST_MONTH))
    refresh.restage(store, [EXECUTION_MONTH], on_bad_month="fail")
    return (
        store.read("staging", "case_counts")
        .where(F.col(S.PARTITION_COLUMN) == F.lit(EXECUTION_MONTH))
        .drop(S.PARTITION_COLUMN, "id", "processed_at")
    )


def metrics_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three metric jobs for 2021-03 into empty tables and count each
    table's rows per date of that month."""
    from pyspark.sql import functions as F

    from panelmetrics.plans import refresh

    store = _store(spark, "monthly")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    refresh.restage(store, [EXECUTION_MONTH])
    refresh.run_metrics(store, [EXECUTION_MONTH], mode="upsert")
    parts = [
        store.read("analytics", t)
        .where(F.col(S.PARTITION_COLUMN) == F.lit(EXECUTION_MONTH))
        .groupBy("metric_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "metric_date", "row_count")
        for t in refresh.METRIC_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _refreshed_store(spark, data_dir, label, county_mode):
    from panelmetrics.plans import refresh

    store = _backfilled_store(spark, data_dir, label)
    manifest, lines = _feed(spark, data_dir)
    refresh.incremental_refresh(store, manifest, lines, county_mode=county_mode)
    return store


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from raw_counts, apply the feed end to end (county metrics
    upserted) and return the county metric table afterwards."""
    store = _refreshed_store(spark, data_dir, "refresh", "upsert")
    return store.read("analytics", "county_metrics").drop(S.PARTITION_COLUMN)


def county_metrics_after_feed_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """As incremental_refresh, but touched county months are replaced."""
    store = _refreshed_store(spark, data_dir, "replace", "replace")
    return store.read("analytics", "county_metrics").drop(S.PARTITION_COLUMN)


def _declared_store(spark, data_dir):
    from panelmetrics.plans import refresh
    from panelmetrics.plans.layers import LayerStore, stable_root

    store = LayerStore(spark, stable_root(spark, data_dir))
    store.declare()
    if store.read("raw", "case_counts").isEmpty():
        refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    return store


def declare_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the layers (idempotently; raw_counts is the initial raw
    content) and list every declared column."""
    return _declared_store(spark, data_dir).describe()


def layer_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound-parameter SQL over the stored layers, all of them filled: raw rows
    per state in a date range."""
    from panelmetrics.plans.layers import query_layers

    return query_layers(
        _backfilled_store(spark, data_dir, "sql"),
        "SELECT state_name, count(*) AS row_count, sum(positive_new_cases) AS new_cases "
        "FROM {raw_case_counts} WHERE report_date BETWEEN :start AND :end GROUP BY state_name",
        {"start": RANGE_START, "end": RANGE_END},
    )


def hotspot_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all layers, then trace the stored county metrics back to raw and
    list those that rest on anomalous or missing source values."""
    from panelmetrics.plans.layers import query_layers

    return query_layers(_backfilled_store(spark, data_dir, "audit"), HOTSPOT_SOURCES)


# ------------------------------------------------------------ chart data


def _selection_states(selection: DataFrame) -> list[str]:
    """Names in a state selection (at most the ten default states or the
    user's explicit list)."""
    return sorted(r[0] for r in selection.select("state_name").distinct().collect())


def state_cases_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date × state matrix of new cases for the default selection over the
    default range; dates a state did not report are 0."""
    selection = state_series_default_top10(spark, data_dir)
    return views.pivot_by_state(selection, "new_cases", _selection_states(selection))


def state_cases_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """State × date matrix of new cases for the default selection; gaps stay
    null.  The date columns are the range's calendar days."""
    selection = state_series_default_top10(spark, data_dir)
    days = (RANGE_END - RANGE_START).days
    dates = [RANGE_START + _dt.timedelta(days=i) for i in range(days + 1)]
    return views.cases_heatmap(selection, dates)


def hotspot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hotspot table as displayed: retitled columns and trend arrows."""
    return views.hotspot_detail(county_hotspots(spark, data_dir))


def dashboard_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all layers from raw_counts, then publish the figures of every
    dashboard page from the stored metric tables."""
    from panelmetrics.operators import dashboard
    from panelmetrics.plans import refresh

    store = _backfilled_store(spark, data_dir, "dashboard")
    stored = {table: store.read("analytics", table) for table in refresh.METRIC_TABLES}
    return dashboard.dashboard_figures(stored, RANGE_START, RANGE_END, HOTSPOT_COUNT)


# ------------------------------------------- late data, gaps, weekly figures


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing from each county's series, also of counties that stopped."""
    return revisions.reporting_gaps(tables.raw_counts(spark, data_dir))


def count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and restated deliveries changed each date's new cases."""
    from panelmetrics.plans import ingest

    return revisions.count_revisions(tables.raw_counts(spark, data_dir), ingest.loadable_kept_lines(*_feed(spark, data_dir)))


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly figures of the stored national and state metrics into
    the weekly summary table and return it."""
    from panelmetrics.plans.layers import with_partition

    national, states = daily_national_metrics(spark, data_dir), state_metrics(spark, data_dir)
    store = _store(spark, "weekly")
    weeks = revisions.weekly_summary(national, states)
    store.upsert("analytics", "weekly_summary", with_partition(weeks, "analytics", "weekly_summary"))
    return _drop_month(store.read("analytics", "weekly_summary"))


def corrected_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases per county, with corrections carried back."""
    return history.corrected_case_series(tables.raw_counts(spark, data_dir))


def hotspot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes in which a county kept returning to the daily top 100."""
    from panelmetrics.plans.layers import with_partition

    store = _store(spark, "episodes")
    store.write_months("analytics", "county_metrics", with_partition(_counties(spark, data_dir), "analytics", "county_metrics"))
    return history.hotspot_episodes(store.read("analytics", "county_metrics"))


def _staged_store(spark, data_dir, label):
    from panelmetrics.plans import refresh

    store = _store(spark, label)
    refresh.stage_rows(store, tables.raw_counts(spark, data_dir))
    return store


def fatality_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw_counts, store every date's box-plot figures, and count how
    often each county's fatality rate lies outside the whiskers."""
    store = _staged_store(spark, data_dir, "spread")
    staging = store.read("staging", "case_counts")
    store.write_months("analytics", "daily_rate_spread", history.daily_rate_spread(staging))
    return history.fatality_rate_outliers(staging, store.read("analytics", "daily_rate_spread"))


def reporting_coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw_counts, store which counties reported on which dates, and
    count counties and states by month, quarter, year and overall."""
    store = _staged_store(spark, data_dir, "coverage")
    store.write_months("analytics", "daily_coverage", history.daily_coverage(store.read("staging", "case_counts")))
    return history.coverage_by_period(store.read("analytics", "daily_coverage"))


def continuous_metrics_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store metrics whose windows cross month boundaries, apply the feed, carry
    its changes into all later rows, and return the state table."""
    from panelmetrics.plans import continuous, refresh

    store = _store(spark, "continuous")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    refresh.restage(store, refresh.month_list(S.DEFAULT_FIRST_MONTH, S.DEFAULT_LAST_MONTH))
    continuous.rebuild_from(store, S.DEFAULT_FIRST_MONTH)
    continuous.refresh_continuous(store, *_feed(spark, data_dir))
    return _drop_month(store.read("analytics", "state_metrics_continuous")).drop("created_at")


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_counts and the feed, then take the files delivered in April
    2022 back out and list the raw rows that this changes."""
    from pyspark.sql import functions as F

    from panelmetrics.plans import refresh, withdraw

    store = _store(spark, "withdraw")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    base = store.snapshot("raw", "case_counts")
    manifest, lines = _feed(spark, data_dir)
    refresh.ingest_into_raw(store, manifest, lines)
    faulty = (F.col("delivered_at") >= F.lit(WITHDRAWN_FROM)) & (F.col("delivered_at") < F.lit(WITHDRAWN_TO))
    return withdraw.withdraw_files(store, manifest, lines, faulty, base)


# ------------------------------------------------------- delivered CSV files


def feed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the delivered CSV files, scanned once and stored with
    the profile of their columns beside them."""
    from panelmetrics.operators import profile
    from panelmetrics.sources import feed

    root = _store(spark, "scan").root
    feed.parse_feed_lines(feed.csv_lines(tables.feed_csv(spark, data_dir))).write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    profile.column_profile(records, list(S.FEED_COLUMNS.values())).write.parquet(f"{root}/profile")
    return records


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_counts into a fresh raw layer, apply the delivered CSV files in
    delivery order, verify the load, and return the stored raw table."""
    from panelmetrics.plans import refresh

    store = _store(spark, "csv")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    return refresh.ingest_csv_files(store, tables.feed_files(spark, data_dir), tables.feed_csv(spark, data_dir)).result


def checked_refresh_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw_counts, take the delivered CSV files through raw, staging and
    metric tables, and return every check made on the way."""
    from panelmetrics.plans import checked, refresh

    store = _store(spark, "checked")
    refresh.load_raw(store, tables.raw_counts(spark, data_dir))
    return checked.checked_refresh(store, tables.feed_files(spark, data_dir), tables.feed_csv(spark, data_dir))
