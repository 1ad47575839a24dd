"""Credit losses: what defaulted loans cost, how cohorts lose money, and provisions for open loans.

All reports start from the loan day panel (:func:`loanlens.operators.panel.loan_day_panel`). A
loan's days are one group of a few hundred rows, so windows over a loan stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum, round_half_away
from loanlens.operators.panel import days_until_late

#: A loan defaults once it is more than this many days past its term.
DEFAULT_DAYS = 30


def paid_out(disbursements: DataFrame, *kinds: str) -> DataFrame:
    """Bookings of the given kinds as ``(loan_id, paid_on, amount)``, ids written as in the panel."""
    return disbursements.filter(F.col("kind").isin(*kinds)).select(
        F.lower(F.trim("loan_id")).alias("loan_id"), F.to_date("paid_out_at").alias("paid_on"), "amount"
    )


def issued_amounts(disbursements: DataFrame) -> DataFrame:
    """``(loan_id, issued_amount)``: what was paid out at issue, after corrections."""
    return paid_out(disbursements, "issue", "correction").groupBy("loan_id").agg(exact_sum("amount").alias("issued_amount"))


def defaulted_loans(panel: DataFrame, *, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """One row per defaulted loan: its exposure on the first day in default, and what came in after it.

    The exposure is the newest known balance up to that day. ``loss`` is what later repayments did
    not cover, and ``lgd`` the part of the exposure that this makes, null without exposure.
    """
    in_default = F.when(F.col("delayed_days") > default_days, F.col("report_date"))
    days = panel.withColumn("default_date", F.min(in_default).over(Window.partitionBy("loan_id"))).filter("default_date is not null")
    known = F.when((F.col("report_date") <= F.col("default_date")) & F.col("balance").isNotNull(), F.struct("report_date", "balance"))
    later = F.when(F.col("report_date") > F.col("default_date"), F.col("repayment"))
    loans = days.groupBy("loan_id").agg(
        F.max("country").alias("country"), F.min("loan_start").alias("loan_start"), F.min("default_date").alias("default_date"),
        F.coalesce(F.max(known)["balance"], F.lit(0.0)).alias("exposure_at_default"), F.coalesce(exact_sum(later), F.lit(0.0)).alias("recovered"),
    )
    loss = round_half_away(F.greatest(F.col("exposure_at_default") - F.col("recovered"), F.lit(0.0)), 2)
    return loans.withColumn("loss", loss).withColumn("lgd", F.when(F.col("exposure_at_default") > 0, F.col("loss") / F.col("exposure_at_default")))


def loss_given_default(panel: DataFrame, disbursements: DataFrame, *, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """:func:`defaulted_loans` with the loss as a share of the amount issued, where that is known."""
    loans = defaulted_loans(panel, default_days=default_days).join(issued_amounts(disbursements), "loan_id", "left")
    share = F.when(F.col("issued_amount") > 0, F.col("loss") / F.col("issued_amount"))
    return loans.select(
        "loan_id", "country", "default_date", "exposure_at_default", "recovered", "loss", "lgd", "issued_amount", share.alias("loss_of_issued")
    )


def vintage_loss_rates(panel: DataFrame, disbursements: DataFrame, *, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Cumulative loss of each issue month's loans, by months of 30 days since issue.

    Every month up to the cohort's greatest reported one has a row, also those without a default.
    """
    issue_month, month = F.trunc("loan_start", "month").alias("issue_month"), F.floor(F.col("age") / 30).cast("int")
    loans = panel.groupBy("loan_id").agg(F.min("loan_start").alias("loan_start"), F.max("loan_age").alias("age"))
    cohorts = loans.join(issued_amounts(disbursements), "loan_id", "left").groupBy(issue_month).agg(
        F.count(F.lit(1)).alias("n_loans"), F.coalesce(exact_sum("issued_amount"), F.lit(0.0)).alias("issued_amount"), F.max(month).alias("last")
    )
    lost = defaulted_loans(panel, default_days=default_days).withColumn("age", F.date_diff("default_date", "loan_start"))
    lost = lost.groupBy(issue_month, month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("loss").cast("decimal(28,2)")).alias("lost"))
    grid = cohorts.withColumn("month", F.explode(F.sequence(F.lit(0), "last"))).join(lost, ["issue_month", "month"], "left")
    so_far = Window.partitionBy("issue_month").orderBy("month")
    curves = grid.withColumns({
        "n_defaulted": F.coalesce(F.sum("n").over(so_far), F.lit(0)), "loss": F.coalesce(F.sum("lost").over(so_far).cast("double"), F.lit(0.0)),
    })
    rate = F.when(F.col("issued_amount") > 0, F.col("loss") / F.col("issued_amount"))
    return curves.select("issue_month", "month", "n_loans", "issued_amount", "n_defaulted", "loss", rate.alias("loss_rate"))


def default_rates(panel: DataFrame, *, horizon: int = 90, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """``(loan_duration, bucket, rate)``: how often a loan is in default within ``horizon`` days of a day in that bucket.

    Only days whose whole horizon lies in the panel count.
    """
    days = panel.withColumn("ahead", days_until_late(default_days)).join(F.broadcast(panel.agg(F.max("report_date").alias("anchor"))))
    days = days.filter(F.col("report_date") <= F.date_sub("anchor", horizon))
    return days.groupBy("loan_duration", "bucket").agg(F.avg(F.coalesce(F.col("ahead") <= horizon, F.lit(False)).cast("int")).alias("rate"))


def loan_loss_provisions(panel: DataFrame, *, horizon: int = 90, open_days: int = 7, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Expected loss of every open loan: exposure, times probability of default, times loss given default.

    A loan is open if it reported within the panel's last ``open_days`` days. Loans in default have
    a probability of 1, others that of their term and bucket. The loss given default is the country's.
    """
    anchor = F.broadcast(panel.agg(F.max("report_date").alias("anchor")))
    last = F.max(F.struct("report_date", "country", "bucket", "loan_duration", "delayed_days")).alias("last")
    known = F.max(F.when(F.col("balance").isNotNull(), F.struct("report_date", "balance")))["balance"]
    loans = panel.groupBy("loan_id").agg(last, F.coalesce(known, F.lit(0.0)).alias("exposure")).select("loan_id", "last.*", "exposure")
    loans = loans.join(anchor, F.col("report_date") > F.date_sub("anchor", open_days)).filter("bucket is not null")
    severity = defaulted_loans(panel, default_days=default_days).groupBy(F.col("country").alias("of")).agg(
        F.sum("loss").alias("lost"), F.sum("exposure_at_default").alias("exposed")
    ).select("of", F.when(F.col("exposed") > 0, F.col("lost") / F.col("exposed")).alias("lgd"))
    # Both lookup tables have a row per country, or per term and bucket.
    rated = loans.join(default_rates(panel, horizon=horizon, default_days=default_days), ["loan_duration", "bucket"], "left")
    rated = rated.join(severity, F.col("country").eqNullSafe(F.col("of")), "left")
    pd = F.when(F.col("delayed_days") > default_days, F.lit(1.0)).otherwise(F.col("rate"))
    return rated.select("loan_id", "report_date", "country", "bucket", "exposure", pd.alias("pd"), "lgd").withColumn(
        "expected_loss", F.col("exposure") * F.col("pd") * F.col("lgd")
    )
