"""Portfolio dashboards: exposure per country and day, approximate distribution figures.

The approximate operators use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), so their state per group is fixed
in size however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import exact_sum


def portfolio_exposure_by_country(base: DataFrame) -> DataFrame:
    """Per report date and country: rows, distinct loans, balance and repayment sums, rows past term.

    ``base`` is cleaned rows carrying ``country`` and raw ``days_past_due``.
    """
    dated = base.filter(F.col("report_date").isNotNull())
    return dated.groupBy("report_date", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("loan_id").alias("n_loans"),
        exact_sum("balance").alias("balance"),
        exact_sum("repayment").alias("repayment"),
        F.count_if(F.col("days_past_due") > 0).alias("n_past_term"),
    )


def approx_balance_quantiles(base: DataFrame, *, accuracy: int = 10000) -> DataFrame:
    """Approximate balance quartiles and 99th percentile per country and report month.

    With ``accuracy`` A the rank error is at most n / A, and each value returned is an
    actual balance of the group.
    """
    rows = base.filter(F.col("report_date").isNotNull() & F.col("country").isNotNull())
    q = F.percentile_approx("balance", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = rows.groupBy("country", F.trunc("report_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    )
    return out.select(
        "country",
        "month",
        "n_rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p99"),
    )


def approx_daily_distinct_borrowers(base: DataFrame, *, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct borrowers and loans with a positive balance per report day."""
    rows = base.filter(F.col("report_date").isNotNull() & (F.col("balance") > 0))
    return rows.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("borrower_id", rsd).alias("borrowers"),
        F.approx_count_distinct("loan_id", rsd).alias("loans"),
    )
