"""Approximate portfolio figures against exact ones over the same cleaned rows."""

from __future__ import annotations

import math

import numpy as np

from loanlens.operators.cleaning import clean_snapshots
from loanlens.plans import risk
from loanlens.sources.tables import read_snapshots


def _rows(spark, tables_dir):
    return clean_snapshots(read_snapshots(spark, tables_dir), carry=("country",)).filter("report_date is not null").toPandas()


def test_quantiles_are_balances_near_the_exact_rank(spark, sf_mid):
    rows = _rows(spark, sf_mid)
    rows["month"] = [d.replace(day=1) for d in rows["report_date"]]
    groups = {key: np.sort(own["balance"].to_numpy()) for key, own in rows.dropna(subset="country").groupby(["country", "month"])}
    found = risk.approx_balance_quantiles(spark, sf_mid).collect()
    assert {(r.country, r.month) for r in found} == set(groups)
    for r in found:
        own = groups[r.country, r.month]
        assert r.n_rows == len(own)
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, side="right")
            assert first <= last and first - 0.01 * len(own) <= math.ceil(p * len(own)) <= last + 0.01 * len(own)


def test_distinct_counts_are_close(spark, sf_mid):
    rows = _rows(spark, sf_mid)
    exact = rows[rows["balance"] > 0].groupby("report_date").agg(n_rows=("loan_id", "size"), borrowers=("borrower_id", "nunique"), loans=("loan_id", "nunique"))
    found = risk.approx_daily_distinct_borrowers(spark, sf_mid).toPandas().set_index("report_date").loc[exact.index]
    assert len(found) == len(exact) and (found["n_rows"] == exact["n_rows"]).all()
    for column in ("borrowers", "loans"):
        assert (abs(found[column] / exact[column] - 1) <= 0.05).mean() >= 0.95
