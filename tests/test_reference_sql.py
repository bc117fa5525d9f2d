"""Each job against an independent DuckDB statement over the same tables."""

import os

import pytest

import oracle
from panelmetrics import jobs
from panelmetrics.operators import metrics_sql as MS
from panelmetrics.operators import profile_sql as PS
from panelmetrics.operators import quality_sql as QS
from panelmetrics.operators import views_sql as VS
from panelmetrics.plans import ingest_sql as IS
from panelmetrics.plans import refresh_sql as RS

CASES = {
    "daily_national_metrics": MS.DAILY_NATIONAL_METRICS_SQL,
    "state_metrics": MS.STATE_METRICS_SQL,
    "county_metrics": MS.COUNTY_METRICS_SQL,
    "county_metrics_continuous": MS.COUNTY_METRICS_CONTINUOUS_SQL,
    "national_metrics_continuous": MS.NATIONAL_METRICS_CONTINUOUS_SQL,
    "national_metrics_excluding_anomalies": MS.NATIONAL_METRICS_EXCLUDING_ANOMALIES_SQL,
    "restage_month": QS.RESTAGE_MONTH_SQL,
    "ingest_feed_files": IS.INGEST_FEED_FILES_SQL,
    "post_load_check": IS.POST_LOAD_CHECK_SQL,
    "backfill_months": RS.BACKFILL_MONTHS_SQL,
    "metrics_for_month": RS.METRICS_FOR_MONTH_SQL,
    "raw_partition_counts": RS.RAW_PARTITION_COUNTS_SQL,
}
for module in (VS, QS, IS, PS):
    for const in dir(module):
        name = const[:-4].lower()
        if const.endswith("_SQL") and hasattr(jobs, name) and name not in CASES:
            CASES[name] = getattr(module, const)


@pytest.fixture(scope="module")
def duck(small_dir):
    return oracle.duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    oracle.assert_same(getattr(jobs, name)(spark, small_dir), duck, CASES[name])


@pytest.mark.parametrize(
    "name",
    ["county_metrics", "daily_national_metrics", "ingest_feed_files", "feed_file_acceptance",
     "state_metrics", "composite_key_check"],
)
def test_odd_tables(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    oracle.assert_same(getattr(jobs, name)(spark, odd), oracle.duck(odd), CASES[name])
