"""Risky-borrower monitoring: latest rows, three-month baseline, recent payments, the risk report.

All per-borrower steps are aggregations (with map-side partial aggregation) rather than
windows over raw rows, because one borrower can hold a large share of all rows: a window
partitioned by borrower would put that whole share into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import round_half_away, shift_months


def anchor_date(base: DataFrame) -> DataFrame:
    """One row, ``anchor_date``: the greatest report date of the whole table."""
    return base.agg(F.max("report_date").alias("anchor_date"))


def with_anchor(df: DataFrame, base: DataFrame, *, months_back: int | None = None) -> DataFrame:
    """``df`` with the anchor date (and optional cutoff ``months_back`` earlier) attached.

    The anchor is a single-row aggregate, so broadcasting it is bounded.
    """
    anchor = anchor_date(base)
    if months_back is not None:
        anchor = anchor.withColumn("cutoff_date", shift_months("anchor_date", -months_back))
    return df.crossJoin(F.broadcast(anchor))


def latest_borrower_snapshot(base: DataFrame) -> DataFrame:
    """Each borrower's newest row, plus ``n_tied``, the number of its rows on that date.

    Among tied rows the one with the largest balance (then days_due, loan_id, repayment,
    loan_start) is taken.
    """
    dated = base.filter(F.col("report_date").isNotNull())
    per_day = dated.groupBy("borrower_id", "report_date").agg(
        F.count(F.lit(1)).alias("n_tied"),
        F.max(F.struct("balance", "days_due", "loan_id", "repayment", "loan_start")).alias("row"),
    )
    latest = per_day.groupBy("borrower_id").agg(F.max(F.struct("report_date", "n_tied", "row")).alias("l"))
    return latest.select(
        "borrower_id",
        F.col("l.row.loan_id").alias("loan_id"),
        F.col("l.row.loan_start").alias("loan_start"),
        F.col("l.report_date").alias("report_date"),
        F.col("l.row.balance").alias("balance"),
        F.col("l.row.repayment").alias("repayment"),
        F.col("l.row.days_due").alias("days_due"),
        F.col("l.n_tied").alias("n_tied"),
    )


def active_risky_loans(latest: DataFrame, *, min_days: int = 10, min_balance: float = 2000.0) -> DataFrame:
    """Latest rows of loans older than ``min_days`` with a balance above ``min_balance``."""
    return latest.filter((F.col("days_due") > min_days) & (F.col("balance") > min_balance))


def borrower_baseline_balance(base: DataFrame, *, months: int = 3) -> DataFrame:
    """Balance rows on each borrower's first report date on or after anchor minus ``months``.

    One output row per base row on that date, so several loans give several rows.
    """
    recent = with_anchor(base.filter(F.col("report_date").isNotNull()), base, months_back=months).filter(
        F.col("report_date") >= F.col("cutoff_date")
    )
    first_day = recent.groupBy("borrower_id").agg(F.min("report_date").alias("date_3m_ago"))
    rows = recent.select("borrower_id", F.col("report_date").alias("date_3m_ago"), F.col("balance").alias("balance_3m_ago"))
    return rows.join(first_day, ["borrower_id", "date_3m_ago"], "inner")


def payment_drop(last: str = "last_payment", prev: str = "prev_payment", *, ratio: float = 0.95) -> list:
    """``percent_payment_drop`` (2 places, 0 without a positive previous payment) and the drop flag."""
    l, p = F.col(last), F.col(prev)
    pct = F.when(p > 0, round_half_away((p - l) / p * 100.0, 2)).otherwise(F.lit(0.0))
    flag = F.when(l < p * ratio, F.lit(1)).otherwise(F.lit(0))
    return [pct.alias("percent_payment_drop"), flag.alias("payment_drop_flag")]


def borrower_last_payments(base: DataFrame) -> DataFrame:
    """The two newest positive repayments per borrower across loans, and the drop between them.

    Rows on one date are taken largest repayment first, then smallest. The per-day rows are
    aggregated first, so the window below sees at most one row per borrower and day.
    """
    paid = base.filter((F.col("repayment") > 0) & F.col("report_date").isNotNull())
    per_day = paid.groupBy("borrower_id", "report_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("repayment").alias("hi"),
        F.min("repayment").alias("lo"),
    )
    w = Window.partitionBy("borrower_id").orderBy(F.col("report_date").desc())
    top2 = per_day.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= 2)
    pair = top2.groupBy("borrower_id").agg(
        F.max(F.when(F.col("rn") == 1, F.col("hi"))).alias("last_payment"),
        F.max(F.when(F.col("rn") == 1, F.col("n"))).alias("n1"),
        F.max(F.when(F.col("rn") == 1, F.col("lo"))).alias("lo1"),
        F.max(F.when(F.col("rn") == 2, F.col("hi"))).alias("hi2"),
    )
    pair = pair.withColumn("prev_payment", F.when(F.col("n1") >= 2, F.col("lo1")).otherwise(F.col("hi2")))
    return pair.select("borrower_id", "last_payment", "prev_payment", *payment_drop())


def risk_monitor(base: DataFrame, *, min_days: int = 10, min_balance: float = 2000.0, months: int = 3) -> DataFrame:
    """Borrowers whose latest row shows an aged, large loan, with baseline and payment flags.

    One row per baseline row (several loans on the baseline date give several rows), or one
    row with a null baseline. Sorted by latest balance, largest first.
    """
    latest = active_risky_loans(latest_borrower_snapshot(base), min_days=min_days, min_balance=min_balance).select(
        "borrower_id",
        F.col("balance").alias("latest_balance"),
        "days_due",
        F.col("report_date").alias("latest_report"),
    )
    baseline = borrower_baseline_balance(base, months=months)
    payments = borrower_last_payments(base).drop("percent_payment_drop", "payment_drop_flag")
    joined = latest.join(baseline, "borrower_id", "left").join(payments, "borrower_id", "left")
    increased = F.when(F.col("latest_balance") > F.col("balance_3m_ago"), F.lit(1)).otherwise(F.lit(0))
    out = joined.select(
        "borrower_id",
        "latest_balance",
        "balance_3m_ago",
        "date_3m_ago",
        "days_due",
        "latest_report",
        "last_payment",
        "prev_payment",
        *payment_drop(),
        increased.alias("balance_increased_flag"),
    )
    return out.orderBy(F.col("latest_balance").desc(), "borrower_id", "balance_3m_ago")
