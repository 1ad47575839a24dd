"""Repayment forecasting for many series at once.

Snapshots reduce to daily series with Spark aggregations; each series is then fitted in
its own group with ``applyInPandas`` (one series per group, so a group holds one row per
day however large the portfolio). The portfolio series is keyed ``'ALL'``; other keys
are country names, and any grouping column can serve.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import parse_date_text
from loanlens.functions.forecast_models import fit_additive, fit_holt_winters
from loanlens.session import ship_package

_DEC = "decimal(38,6)"
PORTFOLIO_KEY = "ALL"

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("series_key", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("weekly", T.DoubleType()),
    ]
)


def daily_repayment_series(raw: DataFrame, *, key: str = "country") -> DataFrame:
    """Daily summed raw repayments: one series for the portfolio and one per ``key`` value.

    Rows whose issue or report text does not parse are dropped; amounts stay raw. The
    per-key daily sums are computed first and the portfolio series is summed from them,
    so the data is aggregated once.
    """
    rows = raw.filter(parse_date_text("loan_issued_at").isNotNull()).select(
        F.col(key).alias("_k"), parse_date_text("report_date_local").alias("ds"), "repaid_amount_day"
    ).filter(F.col("ds").isNotNull())
    per_key = rows.groupBy("_k", "ds").agg(F.sum(F.col("repaid_amount_day").cast(_DEC)).alias("_y"))
    whole = per_key.groupBy("ds").agg(F.sum("_y").alias("_y")).select(F.lit(PORTFOLIO_KEY).alias("series_key"), "ds", "_y")
    keyed = per_key.filter(F.col("_k").isNotNull()).select(F.col("_k").alias("series_key"), "ds", "_y")
    both = whole.unionByName(keyed)
    return both.select("series_key", "ds", F.coalesce(F.col("_y"), F.lit(0).cast(_DEC)).cast("double").alias("y"))


def holdout_split(series: DataFrame, *, n: int = 14) -> DataFrame:
    """Marks each series' last ``n`` days 'test' and the rest 'train' (one row per day per series)."""
    w = Window.partitionBy("series_key").orderBy(F.col("ds").desc())
    return series.withColumn("split", F.when(F.row_number().over(w) <= n, "test").otherwise("train"))


def rolling_mean(series: DataFrame, *, col: str = "y", rows: int = 7) -> DataFrame:
    """Mean of ``col`` over the current and ``rows - 1`` preceding days of a series; null until full."""
    w = Window.partitionBy("series_key").orderBy("ds").rowsBetween(-(rows - 1), 0)
    full = F.count(col).over(w) == rows
    return series.select("series_key", "ds", col, F.when(full, F.avg(col).over(w)).alias(f"{col}_roll"))


def error_metrics(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """MAE, median absolute error, RMSE and SMAPE (0/0 pairs skipped) of (y, yhat) pairs per key."""
    err = F.abs(F.col("y") - F.col("yhat"))
    denom = (F.abs(F.col("y")) + F.abs(F.col("yhat"))) / 2.0
    term = F.when(denom != 0, F.abs(F.col("yhat") - F.col("y")) / denom)
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(err).alias("mae"),
        F.percentile(err, 0.5).alias("medae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(term) * 100.0).alias("smape"),
    )


def naive_weekly_errors(split: DataFrame) -> DataFrame:
    """Errors of forecasting each test day by the same series' value 7 days earlier."""
    test = split.filter(F.col("split") == "test").select("series_key", "ds", "y")
    lagged = split.select("series_key", F.date_add("ds", 7).alias("ds"), F.col("y").alias("yhat"))
    return error_metrics(test.join(lagged, ["series_key", "ds"], "inner"), ["series_key"])


def _series_seed(key: str, seed: int) -> int:
    return (int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) ^ seed) & 0x7FFFFFFF


def _fit_group(horizon: int, seed: int, min_additive: int, min_holt_winters: int):
    epoch = dt.date(1970, 1, 1)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["series_key"].iloc[0]
        train = pdf[pdf["split"] == "train"].sort_values("ds")
        out = []
        # The steps reach a week past the last known day, however many test days are missing.
        steps = max(horizon, (pdf["ds"].max() - train["ds"].max()).days + 7) if len(train) else horizon
        if len(train) >= min_additive:
            days = np.array([(d - epoch).days for d in train["ds"]], dtype=float)
            last = int(days.max())
            horizon_days = np.concatenate([days, np.arange(last + 1, last + steps + 1, dtype=float)])
            r = fit_additive(days, train["y"].to_numpy(float), horizon_days, seed=_series_seed(key, seed))
            for i, dn in enumerate(horizon_days):
                step = int(dn) - last
                out.append((key, "additive", epoch + dt.timedelta(days=int(dn)), step if step > 0 else None,
                            r["yhat"][i], r["lower"][i], r["upper"][i], r["trend"][i], r["weekly"][i]))
        if len(train) >= min_holt_winters:
            last_day = max(train["ds"])
            daily = np.full((last_day - min(train["ds"])).days + 1, np.nan)
            daily[[(d - min(train["ds"])).days for d in train["ds"]]] = train["y"]
            hw = fit_holt_winters(daily, steps)
            for h in range(1, steps + 1):
                out.append((key, "holt_winters", last_day + dt.timedelta(days=h), h,
                            float(hw["yhat"][h - 1]), None, None, None, None))
        return pd.DataFrame(out, columns=FORECAST_SCHEMA.fieldNames())

    return fit


def fit_forecasts(split: DataFrame, *, horizon: int = 21, seed: int = 42,
                  min_additive: int = 2, min_holt_winters: int = 14) -> DataFrame:
    """Both models fitted on each series' 'train' rows, in one grouped pass.

    Rows: model 'additive' for every training day and the ``horizon`` days after the last
    one (with interval, trend and weekly parts); model 'holt_winters' for steps 1 to
    ``horizon`` (``step`` counts days after the last training day). Where test days are
    missing, both go on to a week after the series' last day. Series too short for a model
    get no rows for it.
    """
    ship_package(split.sparkSession)
    return split.select("series_key", "ds", "y", "split").groupBy("series_key").applyInPandas(
        _fit_group(horizon, seed, min_additive, min_holt_winters), FORECAST_SCHEMA
    )


def _additive_rows(forecasts: DataFrame, steps: int) -> DataFrame:
    return forecasts.filter((F.col("model") == "additive") & (F.coalesce("step", F.lit(0)) <= steps))


def additive_forecast(forecasts: DataFrame, *, steps: int = 21) -> DataFrame:
    return _additive_rows(forecasts, steps).select("series_key", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_components(forecasts: DataFrame, *, steps: int = 21) -> DataFrame:
    return _additive_rows(forecasts, steps).select("series_key", "ds", "trend", "weekly")


def holt_winters_forecast(forecasts: DataFrame, *, steps: int = 14) -> DataFrame:
    return forecasts.filter((F.col("model") == "holt_winters") & (F.col("step") <= steps)).select("series_key", "ds", "yhat")


def next_week_forecast(series: DataFrame, forecasts: DataFrame, *, days: int = 7) -> DataFrame:
    """Both models at the ``days`` calendar days after each series' last day, without refitting."""
    ends = series.groupBy("series_key").agg(F.max("ds").alias("_last"))
    dates = ends.select("series_key", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", days))).alias("ds"))
    picked = forecasts.join(dates, ["series_key", "ds"], "inner")
    return picked.select("series_key", "model", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_backtest(split: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Both models' errors on each series' test days.

    Additive predictions pair by date; Holt-Winters step k pairs with the k-th test day.
    """
    test = split.filter(F.col("split") == "test").select("series_key", "ds", "y")
    k = F.row_number().over(Window.partitionBy("series_key").orderBy("ds"))
    test_k = test.withColumn("step", k)
    add = forecasts.filter(F.col("model") == "additive").select("series_key", "model", "ds", "yhat")
    hw = forecasts.filter(F.col("model") == "holt_winters").select("series_key", "model", "step", "yhat")
    pairs = test.join(add, ["series_key", "ds"], "inner").select("series_key", "model", "y", "yhat").unionByName(
        test_k.join(hw, ["series_key", "step"], "inner").select("series_key", "model", "y", "yhat")
    )
    return error_metrics(pairs, ["series_key", "model"])
