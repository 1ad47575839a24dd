"""Exposure per borrower and loan: latest totals, top borrowers, weekly balance tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum, round_half_away, week_of_year_monday, year_week_label
from loanlens.operators.monitoring import with_anchor


def latest_total_balance(base: DataFrame) -> DataFrame:
    """Per borrower: its latest report date and the summed balance of all its rows on that date."""
    dated = base.filter(F.col("report_date").isNotNull())
    per_day = dated.groupBy("borrower_id", "report_date").agg(exact_sum("balance").alias("total"))
    latest = per_day.groupBy("borrower_id").agg(F.max(F.struct("report_date", "total")).alias("l"))
    return latest.select(
        "borrower_id",
        F.col("l.report_date").alias("latest_date"),
        F.col("l.total").alias("total_outstanding"),
    )


def top_borrowers(totals: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` borrowers with the largest ``total_outstanding``, ranked from 1.

    Ties at the cut are broken by borrower id. The limit is a global top-k (a bounded
    ``TakeOrderedAndProject``), so the ranking window below sees at most ``k`` rows.
    """
    top = totals.orderBy(F.col("total_outstanding").desc(), "borrower_id").limit(k)
    w = Window.orderBy(F.col("total_outstanding").desc(), "borrower_id")
    return top.select(F.row_number().over(w).alias("rank"), "borrower_id", "total_outstanding")


def loan_week_ends(base: DataFrame) -> DataFrame:
    """Each loan's last report date in every week and its summed balance on that date.

    Weeks are ``'YYYY-WW'`` with week 01 starting on the year's first Monday.
    """
    dated = base.filter(F.col("report_date").isNotNull())
    per_day = dated.groupBy("borrower_id", "loan_id", "report_date").agg(exact_sum("balance").alias("balance"))
    per_week = per_day.withColumn("year_week", year_week_label("report_date")).groupBy(
        "borrower_id", "loan_id", "year_week"
    ).agg(F.max(F.struct("report_date", "balance")).alias("e"))
    return per_week.select(
        "borrower_id",
        "loan_id",
        "year_week",
        F.col("e.report_date").alias("week_end_date"),
        F.col("e.balance").alias("balance"),
    )


def trailing_weeks(base: DataFrame, *, weeks_back: int = 6) -> DataFrame:
    """Rows in the anchor date's year whose week number is at least the anchor's minus ``weeks_back``."""
    dated = base.filter(F.col("report_date").isNotNull())
    anchored = with_anchor(dated, base)
    keep = (F.year("report_date") == F.year("anchor_date")) & (
        week_of_year_monday("report_date") >= week_of_year_monday("anchor_date") - weeks_back
    )
    return anchored.filter(keep).drop("anchor_date")


def week_over_week(weekly: DataFrame) -> DataFrame:
    """Absolute and percent change from the borrower's previous week-end row (2 places).

    The percent change is null unless the previous total is positive.
    """
    w = Window.partitionBy("borrower_id").orderBy("week_end_date")
    prev = F.lag("total_outstanding").over(w)
    change = F.col("total_outstanding") - prev
    return weekly.select(
        "*",
        round_half_away(change, 2).alias("change_abs"),
        F.when(prev > 0, round_half_away(change * 100.0 / prev, 2)).alias("change_pct"),
    )


def weekly_balance_evolution(base: DataFrame, *, k: int = 10, weeks_back: int = 6) -> DataFrame:
    """Week-end balances and week-over-week changes for the top ``k`` borrowers.

    The top-k id list is bounded by ``k`` and broadcast into a semi join, so only those
    borrowers' rows reach the weekly aggregation.
    """
    top = top_borrowers(latest_total_balance(base), k=k).select("borrower_id")
    rows = trailing_weeks(base, weeks_back=weeks_back).join(F.broadcast(top), "borrower_id", "left_semi")
    ends = loan_week_ends(rows)
    weekly = ends.groupBy("borrower_id", "year_week", "week_end_date").agg(
        exact_sum("balance").alias("total_outstanding")
    )
    return week_over_week(weekly).orderBy("borrower_id", "week_end_date")


def loan_current_state(base: DataFrame) -> DataFrame:
    """One row per loan: first and last report, balance on the last report, total repaid, gaps.

    ``base`` must carry ``received_at``; among rows on the last report date the latest
    arrival gives the balance.
    """
    dated = base.filter(F.col("report_date").isNotNull())
    per_day = dated.groupBy("loan_id", "report_date").agg(
        F.min("borrower_id").alias("borrower_id"),
        exact_sum("repayment").alias("repaid"),
        F.max(F.struct("received_at", "balance")).alias("last_arrival"),
    )
    per_loan = per_day.groupBy("loan_id").agg(
        F.min("borrower_id").alias("borrower_id"),
        F.min("report_date").alias("first_report"),
        F.max(F.struct("report_date", "last_arrival")).alias("last"),
        F.sum(F.col("repaid").cast("decimal(38,6)")).cast("double").alias("total_repaid"),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return per_loan.select(
        "loan_id",
        "borrower_id",
        "first_report",
        F.col("last.report_date").alias("last_report"),
        F.col("last.last_arrival.balance").alias("balance"),
        "total_repaid",
        "n_reports",
        (F.datediff(F.col("last.report_date"), F.col("first_report")) + 1 - F.col("n_reports"))
        .cast("long")
        .alias("missing_days"),
    )
