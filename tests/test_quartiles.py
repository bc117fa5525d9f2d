"""Approximate daily CFR quartiles against a brute-force rank check."""

import oracle
from panelmetrics import jobs
from panelmetrics.operators.metrics_sql import STAGING_CTE, _with

RATES_BY_DATE = _with(STAGING_CTE) + """
SELECT report_date, list(CAST(case_fatality_rate AS DOUBLE) ORDER BY case_fatality_rate) AS rates
FROM staging GROUP BY report_date"""


def test_quartiles_within_rank_tolerance(spark, small_dir):
    rates = {d: r for d, r in oracle.duck(small_dir).sql(RATES_BY_DATE).fetchall()}
    got = jobs.daily_cfr_quartiles_approx(spark, small_dir).collect()
    assert {r["report_date"] for r in got} == set(rates)
    for row in got:
        values = rates[row["report_date"]]
        n = len(values)
        assert row["n"] == n
        assert float(row["min_rate"]) == values[0] and float(row["max_rate"]) == values[-1]
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = float(row[col])
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (row["report_date"], col, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (row["report_date"], col)
