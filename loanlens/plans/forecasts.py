"""Repayment forecasting jobs: daily series, holdout, both models and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import forecasting as fc
from loanlens.plans import sqlparts as S
from loanlens.sources.tables import read_snapshots


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.daily_repayment_series(read_snapshots(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.holdout_split(_series(spark, tables_dir))


def daily_repayment_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir)


def repayment_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir)


def repayment_rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.rolling_mean(_series(spark, tables_dir))


def forecast_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.naive_weekly_errors(_split(spark, tables_dir))


def additive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.additive_forecast(fc.fit_forecasts(_split(spark, tables_dir)))


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_components(fc.fit_forecasts(_split(spark, tables_dir)))


def holt_winters_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.holt_winters_forecast(fc.fit_forecasts(_split(spark, tables_dir)))


def next_week_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = _series(spark, tables_dir)
    return fc.next_week_forecast(series, fc.fit_forecasts(fc.holdout_split(series)))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = _split(spark, tables_dir)
    return fc.forecast_backtest(split, fc.fit_forecasts(split))


# Reference SQL (DuckDB) restating the deterministic jobs; tests compare the jobs with these.

DAILY_REPAYMENT_SERIES_SQL = f"""
WITH r AS (
  SELECT country, {S.parse_date('report_date_local')} AS ds, repaid_amount_day FROM loan_snapshots
  WHERE {S.parse_date('loan_issued_at')} IS NOT NULL AND {S.parse_date('report_date_local')} IS NOT NULL)
SELECT 'ALL' AS series_key, ds, coalesce({S.exact_sum('repaid_amount_day')}, 0.0) AS y FROM r GROUP BY ds
UNION ALL
SELECT country AS series_key, ds, coalesce({S.exact_sum('repaid_amount_day')}, 0.0) AS y FROM r
WHERE country IS NOT NULL GROUP BY country, ds
"""

REPAYMENT_HOLDOUT_SPLIT_SQL = f"""
SELECT series_key, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY series_key ORDER BY ds DESC) <= 14 THEN 'test' ELSE 'train' END AS split
FROM ({DAILY_REPAYMENT_SERIES_SQL})
"""

REPAYMENT_ROLLING_MEAN_SQL = f"""
SELECT series_key, ds, y,
       CASE WHEN count(y) OVER w = 7 THEN avg(y) OVER w END AS y_roll
FROM ({DAILY_REPAYMENT_SERIES_SQL})
WINDOW w AS (PARTITION BY series_key ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH s AS ({REPAYMENT_HOLDOUT_SPLIT_SQL}),
p AS (SELECT t.series_key, t.y, l.y AS yhat FROM s t JOIN s l
      ON t.series_key = l.series_key AND l.ds = t.ds - 7 WHERE t.split = 'test')
SELECT series_key, count(*) AS n_points, avg(abs(y - yhat)) AS mae, quantile_cont(abs(y - yhat), 0.5) AS medae,
       sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       avg(CASE WHEN abs(y) + abs(yhat) <> 0 THEN abs(yhat - y) / ((abs(y) + abs(yhat)) / 2.0) END) * 100.0 AS smape
FROM p GROUP BY series_key
"""
