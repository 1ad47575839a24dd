"""Daily loan panel with corrections applied, and the credit-risk reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum
from loanlens.operators.cleaning import clean_snapshots

#: Upper ends, in days past term, of the delinquency buckets.
BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def _latest(amount: str, known: Column | None = None) -> Column:
    """The amount of the latest-received row where it is neither null nor negative, among rows that are ``known``."""
    counts = F.col(amount) >= 0 if known is None else (F.col(amount) >= 0) & known
    return F.max(F.when(counts, F.struct("received_at", amount)))[amount]


def _panel_rows(raw: DataFrame) -> DataFrame:
    """The snapshot rows that count: valid ids and dates, and not before the loan started."""
    carry = ("country", "loan_duration", "outstanding_balance", "repaid_amount_day", "received_at")
    return clean_snapshots(raw, carry=carry).filter("report_date >= loan_start").withColumn("loan_id", F.lower("loan_id"))


def loan_day_panel(raw: DataFrame) -> DataFrame:
    """One row per loan and report day, with age, days past term and delinquency bucket.

    Of several rows for a day, the latest received gives the amounts. What belongs to the loan
    (borrower, country, term, start) is the same on all its days. Rows reported before the
    loan started are left out.
    """
    # A loan has one row a day here, so its window is small.
    days = _panel_rows(raw).groupBy("loan_id", "report_date").agg(
        _latest("outstanding_balance").alias("balance"), _latest("repaid_amount_day").alias("repayment"), F.max("days_due").alias("days_due"),
        F.max("borrower_id").alias("borrower_id"), F.max("country").alias("country"),
        F.min("loan_start").alias("loan_start"), F.max("loan_duration").alias("loan_duration"),
    )
    loan = Window.partitionBy("loan_id")
    days = days.withColumns({
        **{c: F.max(c).over(loan) for c in ("borrower_id", "country", "loan_duration")}, "loan_start": F.min("loan_start").over(loan),
    })
    late = F.when(F.col("loan_duration").isNotNull(), F.greatest(F.col("days_due") - F.col("loan_duration"), F.lit(0))).cast("int")
    bucket = F.coalesce(*[F.when(F.col("delayed_days") <= most, F.lit(name)) for name, most in BUCKETS.items()], F.when(F.col("delayed_days") > 90, F.lit("90+")))
    return days.withColumn("delayed_days", late).select(
        "loan_id", "report_date", "borrower_id", "country", "loan_start", "loan_duration", "balance", "repayment",
        F.date_diff("report_date", "loan_start").alias("loan_age"), "delayed_days", bucket.alias("bucket"),
    )


def days_until_late(more_than: int) -> Column:
    """Days from a panel row to its loan's next one that is more than ``more_than`` days past term; null if there is none.

    A running minimum from the loan's last day backwards, so days are never joined with later days.
    """
    later = Window.partitionBy("loan_id").orderBy(F.desc("report_date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.date_diff(F.min(F.when(F.col("delayed_days") > more_than, F.col("report_date"))).over(later), "report_date")


def delinquency_roll_rates(panel: DataFrame) -> DataFrame:
    """Share of loans that move from one delinquency bucket to another by the next week.

    A loan counts with its last bucket of each week, and only if it also reports in the next.
    """
    week = F.date_trunc("week", "report_date").cast("date")
    weeks = panel.filter("bucket is not null").groupBy("loan_id", week.alias("week_start")).agg(F.max_by("bucket", "report_date").alias("from_bucket"))
    following = F.lead(F.struct("week_start", "from_bucket")).over(Window.partitionBy("loan_id").orderBy("week_start"))
    moves = weeks.withColumn("next", following).filter(F.col("next.week_start") == F.date_add("week_start", 7))
    counts = moves.groupBy("week_start", "from_bucket", F.col("next.from_bucket").alias("to_bucket")).agg(F.count(F.lit(1)).alias("n_loans"))
    return counts.withColumn("share", F.col("n_loans") / F.sum("n_loans").over(Window.partitionBy("week_start", "from_bucket")))


def vintage_delay_curves(panel: DataFrame, *, delay_days: int = 10) -> DataFrame:
    """Share of delayed loans by issue month and age, of those reporting and of the whole cohort."""
    first = F.row_number().over(Window.partitionBy("loan_id").orderBy("report_date")) == 1
    rows = panel.filter("delayed_days is not null").withColumn("first", first)
    ages = rows.groupBy(F.trunc("loan_start", "month").alias("issue_month"), "loan_age").agg(
        F.count(F.lit(1)).alias("n_reported"), F.count_if(F.col("delayed_days") > delay_days).alias("n_delayed"), F.count_if("first").alias("n_new")
    )
    ages = ages.withColumn("n_cohort", F.sum("n_new").over(Window.partitionBy("issue_month")))
    return ages.select(
        "issue_month", "loan_age", "n_reported", "n_delayed", "n_cohort",
        (F.col("n_delayed") / F.col("n_reported")).alias("delay_rate"), (F.col("n_delayed") / F.col("n_cohort")).alias("cohort_delay_rate"),
    )


def reporting_revisions(raw: DataFrame, *, lags: tuple[int, ...] = (1, 3, 7, 14, 30, 60)) -> DataFrame:
    """Each report day's totals as they were known ``lag_days`` later, next to the final ones.

    One pass over the rows gives a loan's values at all lags, by the rules of :func:`loan_day_panel`.
    Lags that reach beyond the table's newest arrival are left out.
    """
    rows = _panel_rows(raw).withColumn("after", F.date_diff(F.to_date("received_at"), "report_date"))
    values = [_latest("outstanding_balance").alias("final")]
    for lag in lags:
        known = F.col("after") <= lag
        values += [F.max(known.cast("int")).alias(f"known_{lag}"), _latest("outstanding_balance", known).alias(f"balance_{lag}"), _latest("repaid_amount_day", known).alias(f"repayment_{lag}")]
    loans = rows.groupBy("report_date", "loan_id").agg(*values)

    def total(column: str) -> Column:
        return F.coalesce(exact_sum(column), F.lit(0.0))

    at_lag = [F.struct(F.lit(n).alias("lag_days"), F.coalesce(F.sum(f"known_{n}"), F.lit(0)).alias("n_loans"), total(f"balance_{n}").alias("balance"), total(f"repayment_{n}").alias("repayment")) for n in lags]
    days = loans.groupBy("report_date").agg(total("final").alias("final_balance"), F.array(*at_lag).alias("lags")).select("report_date", "final_balance", F.inline("lags"))
    newest = F.broadcast(raw.agg(F.to_date(F.max("received_at")).alias("newest")))
    days = days.join(newest, F.date_add("report_date", F.col("lag_days")) <= F.col("newest"))
    share = F.when(F.col("final_balance") > 0, F.col("balance") / F.col("final_balance"))
    return days.select("report_date", "lag_days", "n_loans", "balance", "repayment", "final_balance", share.alias("balance_share"))
