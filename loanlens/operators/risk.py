"""Rule-based lateness flags and the aggregates built on them.

Note on grain: these figures count snapshot rows, so a loan contributes once per report
day, and "exposure" sums every day of every loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import elapsed_days, exact_sum, parse_date_text


def delayed_days(issued_text: str = "loan_issued_at", report_text: str = "report_date_local", term: str = "loan_duration"):
    """``max(days from issue instant to report midnight (floored) - term, 0)``; null if an input is missing."""
    age = elapsed_days(issued_text, parse_date_text(report_text), floor=True)
    late = age - F.col(term)
    return F.when(late.isNotNull(), F.greatest(late, F.lit(0))).cast("int")


def loan_delay_flags(
    raw: DataFrame,
    *,
    delay_days: int = 10,
    high_balance: float = 2000.0,
    short_term: int = 36,
    default_days: int = 30,
) -> DataFrame:
    """Every raw row with ``delayed_days`` and the delay, balance, term, risky and default flags.

    A flag whose input is null is false (0).
    """
    flagged = raw.withColumn("delayed_days", delayed_days())
    risk = F.coalesce(F.col("delayed_days") > delay_days, F.lit(False))
    high = F.coalesce(F.col("outstanding_balance") > high_balance, F.lit(False))
    return flagged.select(
        "borrower_id",
        "loan_id",
        "country",
        "report_date_local",
        "loan_duration",
        "outstanding_balance",
        "delayed_days",
        risk.alias("delay_risk"),
        high.alias("high_balance"),
        F.coalesce(F.col("loan_duration") <= short_term, F.lit(False)).alias("short_loan"),
        (risk & high).alias("risky_loan"),
        F.when(F.col("delayed_days") > default_days, F.lit(1)).otherwise(F.lit(0)).alias("in_default"),
    )


def _share(flag: str):
    return F.avg(F.col(flag).cast("int"))


def delay_rate_by_balance(flags: DataFrame) -> DataFrame:
    """Share of rows in delay for high-balance versus other rows."""
    return flags.groupBy("high_balance").agg(
        F.count(F.lit(1)).alias("n_rows"), _share("delay_risk").alias("delay_risk")
    ).withColumn("delay_percentage", F.col("delay_risk") * 100.0)


def on_time_rate_by_duration(flags: DataFrame) -> DataFrame:
    """Share of rows not in delay for short versus longer terms."""
    return flags.groupBy("short_loan").agg(
        F.count(F.lit(1)).alias("n_rows"), _share("delay_risk").alias("delay_risk")
    ).withColumn("on_time_percentage", (F.lit(1.0) - F.col("delay_risk")) * 100.0)


def country_risk(flags: DataFrame) -> DataFrame:
    """Delay rate and summed raw balance per country, riskiest first."""
    out = flags.filter(F.col("country").isNotNull()).groupBy("country").agg(
        _share("delay_risk").alias("delay_risk"),
        F.coalesce(exact_sum("outstanding_balance"), F.lit(0.0)).alias("outstanding_balance"),
    )
    out = out.withColumn("delay_percentage", F.col("delay_risk") * 100.0)
    return out.orderBy(F.col("delay_percentage").desc(), F.col("outstanding_balance").desc(), "country")


def modal_value(df: DataFrame, keys: list[str], col: str, *, count_name: str = "n_rows") -> DataFrame:
    """Most frequent non-null ``col`` per key (smallest on ties), its count and the distinct count.

    Counting per (key, value) first keeps the per-key state to one row per distinct value.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v"))).alias("_b"),
        F.count(F.lit(1)).alias("n_values"),
    )
    return best.select(*keys, F.col("_b.v").alias(col), (-F.col("_b.neg")).alias(count_name), "n_values")


def risky_customers(flags: DataFrame) -> DataFrame:
    """Per borrower (id as delivered), over rows that are both high-balance and in delay."""
    risky = flags.filter(F.col("risky_loan") & F.col("borrower_id").isNotNull())
    agg = risky.groupBy("borrower_id").agg(
        exact_sum("outstanding_balance").alias("outstanding_balance"),
        F.max("delayed_days").alias("delayed_days"),
        F.max("loan_duration").alias("loan_duration"),
    )
    mode = modal_value(risky, ["borrower_id"], "country").select("borrower_id", "country")
    return agg.join(mode, "borrower_id", "left")


def borrower_modal_country(raw: DataFrame) -> DataFrame:
    """Each trimmed borrower id's most frequent country, its row count and distinct countries."""
    rows = raw.select(F.trim("borrower_id").alias("borrower_id"), "country").filter(
        F.col("borrower_id").isNotNull() & (F.col("borrower_id") != "")
    )
    return modal_value(rows, ["borrower_id"], "country").withColumnRenamed("n_values", "n_countries")


def model_rows_filter(flags: DataFrame) -> DataFrame:
    """Rows usable by the default model: balance, term and country all present."""
    return flags.filter(
        F.col("outstanding_balance").isNotNull() & F.col("loan_duration").isNotNull() & F.col("country").isNotNull()
    )


def default_class_shares(flags: DataFrame) -> DataFrame:
    """Rows and share per ``in_default`` value over rows usable by the default model."""
    counts = model_rows_filter(flags).groupBy("in_default").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "in_default", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )
