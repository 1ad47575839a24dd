"""Forecast models recover planted series; error measures match hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators import forecasting as fc

PATTERN = [0, 10, 20, 5, -5, -10, -20]


def _planted(spark, days=70, scales=(1.0, 3.0)):
    start = dt.date(2025, 1, 6)
    rows = []
    for i, s in enumerate(scales):
        for t in range(days):
            rows.append((f"k{i}", start + dt.timedelta(days=t), s * (100 + 2 * t + PATTERN[t % 7])))
    return spark.createDataFrame(rows, "series_key string, ds date, y double")


def _truth(t, s):
    return s * (100 + 2 * t + PATTERN[t % 7])


def test_models_recover_planted_series(spark):
    series = _planted(spark)
    split = fc.holdout_split(series)
    fits = fc.fit_forecasts(split).collect()
    start = dt.date(2025, 1, 6)
    for r in fits:
        s = 1.0 if r.series_key == "k0" else 3.0
        t = (r.ds - start).days
        assert r.yhat == pytest.approx(_truth(t, s), rel=0.02)
        if r.model == "additive":
            assert r.yhat_lower <= r.yhat <= r.yhat_upper
            assert r.trend + r.weekly == pytest.approx(r.yhat, rel=1e-6)
    add = [r for r in fits if r.model == "additive" and r.series_key == "k0"]
    assert len(add) == 56 + 21
    hw = [r for r in fits if r.model == "holt_winters" and r.series_key == "k0"]
    assert sorted(r.step for r in hw) == list(range(1, 22))


def test_weekly_component_sums_to_zero(spark):
    comps = fc.forecast_components(fc.fit_forecasts(fc.holdout_split(_planted(spark, scales=(1.0,)))))
    weekly = [r.weekly for r in comps.orderBy("ds").collect()]
    assert abs(sum(weekly[:7])) < 1e-6 * max(abs(w) for w in weekly)


def test_short_series_get_no_rows(spark):
    series = _planted(spark, days=20, scales=(1.0,))
    fits = fc.fit_forecasts(fc.holdout_split(series)).collect()
    # Six training days: enough for the additive model, too few for Holt-Winters.
    assert {r.model for r in fits} == {"additive"}


def test_error_measures_case(spark):
    pairs = spark.createDataFrame([("a", 0.0, 0.0), ("a", 100.0, 110.0), ("a", 200.0, 170.0)], "k string, y double, yhat double")
    r = fc.error_metrics(pairs, ["k"]).first()
    assert r.n_points == 3
    assert r.mae == pytest.approx(13.3333, abs=1e-4)
    assert r.medae == pytest.approx(10.0)
    assert r.rmse == pytest.approx(18.2574, abs=1e-4)
    assert r.smape == pytest.approx(12.8700, abs=1e-4)


def test_backtest_pairs_every_test_day(spark):
    split = fc.holdout_split(_planted(spark))
    bt = fc.forecast_backtest(split, fc.fit_forecasts(split)).collect()
    assert {(r.series_key, r.model) for r in bt} == {(k, m) for k in ("k0", "k1") for m in ("additive", "holt_winters")}
    assert all(r.n_points == 14 and r.smape < 2.0 for r in bt)
    nxt = fc.next_week_forecast(_planted(spark), fc.fit_forecasts(split))
    assert nxt.filter(F.col("model") == "holt_winters").count() == 14


def test_missing_days_keep_the_weekday_and_the_next_week(spark):
    start = dt.date(2025, 1, 6)
    # One day is missing early and one near the end of training, and three in the test period.
    gone = [start + dt.timedelta(days=t) for t in (3, 50, 60, 63, 66)]
    series = _planted(spark, scales=(1.0,)).filter(~F.col("ds").isin(gone))
    fits = fc.fit_forecasts(fc.holdout_split(series))
    for r in fc.holt_winters_forecast(fits).collect():
        assert r.yhat == pytest.approx(_truth((r.ds - start).days, 1.0), rel=0.02)
    week = fc.next_week_forecast(series, fits).collect()
    days = [start + dt.timedelta(days=t) for t in range(70, 77)]
    assert sorted((r.model, r.ds) for r in week) == [(m, d) for m in ("additive", "holt_winters") for d in days]
