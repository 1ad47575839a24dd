"""Lending decisions: what past loans earned, and how likely a new loan is to default.

Scores use only what was known on the day a loan was issued, and learn only from loans whose
outcome was known before the period that is scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum
from loanlens.operators.lifecycle import borrower_debt_at_issue
from loanlens.operators.losses import DEFAULT_DAYS
from loanlens.session import ship_package

#: Log of yearly growth at which a rate of return is looked for, dense around 0.
GROWTH = np.concatenate([-np.geomspace(1e-4, 700, 4000)[::-1], [0.0], np.geomspace(1e-4, 700, 4000)])


def yearly_return(days: np.ndarray, amounts: np.ndarray) -> float | None:
    """The rate nearest 0 at which the amounts, discounted to day 0, add up to nothing; None if there is none."""

    def value(growth: np.ndarray) -> np.ndarray:
        powers = -np.outer(growth, days / 365)
        # Only the sign matters, so the largest power is taken out.
        return (np.exp(powers - powers.max(axis=1, keepdims=True)) * amounts).sum(axis=1)

    signs = np.sign(value(GROWTH))
    found = GROWTH[signs == 0].tolist()
    for at in np.flatnonzero(signs[1:] * signs[:-1] < 0):
        low, high = GROWTH[at], GROWTH[at + 1]
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if np.sign(value(np.array([middle]))[0]) == signs[at] else (low, middle)
        found.append((low + high) / 2)
    return min(np.expm1(found).tolist(), key=abs, default=None)


def _returns(flows: pd.DataFrame) -> pd.DataFrame:
    rate = yearly_return(flows["day"].to_numpy(dtype=float), flows["amount"].to_numpy())
    return pd.DataFrame({"term": [flows["term"].iloc[0]], "month": [flows["month"].iloc[0]], "yearly_return": [rate]}).astype({"term": "Int32", "yearly_return": "float64"})


def cohort_returns(panel: DataFrame, disbursements: DataFrame, *, open_days: int = 7) -> DataFrame:
    """Profit and yearly rate of return by loan term and issue month.

    Loans issued before the panel begins, or without payouts in the ledger, are left out. What loans
    that still report owe counts as money to come; what others owe is lost. Amounts are added up per
    cohort and day since issue before the rate is solved, so its input grows with days, not loans.
    """
    ship_package(panel.sparkSession)
    span = F.broadcast(panel.agg(F.min("report_date").alias("begin"), F.max("report_date").alias("anchor")))
    known = F.max(F.when(F.col("balance").isNotNull(), F.struct("report_date", "balance")))["balance"]
    loans = panel.groupBy("loan_id", "loan_start", F.col("loan_duration").alias("term")).agg(F.max("report_date").alias("last"), known.alias("owed")).join(span, F.col("loan_start") >= F.col("begin"))
    ledger = disbursements.select(F.lower(F.trim("loan_id")).alias("loan_id"), F.to_date("paid_out_at").alias("on"), "amount")
    loans = loans.join(ledger.select("loan_id").distinct(), "loan_id", "left_semi").withColumn("month", F.trunc("loan_start", "month"))
    cohort = loans.select("loan_id", "term", "month", "loan_start", "anchor")

    def flows(rows: DataFrame, **kinds: str) -> DataFrame:
        day = F.date_diff("on", "loan_start").alias("day")
        return rows.select("term", "month", day, *[F.col(kinds[k]).cast("decimal(28,6)").alias(k) if k in kinds else F.lit(None).cast("decimal(28,6)").alias(k) for k in ("paid_out", "repaid", "open_balance")])

    moved = flows(ledger.join(cohort, "loan_id").filter(F.col("on") <= F.col("anchor")), paid_out="amount").union(
        flows(panel.select("loan_id", F.col("report_date").alias("on"), "repayment").join(cohort, "loan_id"), repaid="repayment")
    ).union(flows(loans.filter(F.col("last") > F.date_sub("anchor", open_days)).withColumn("on", F.col("last")), open_balance="owed"))
    names = ("paid_out", "repaid", "open_balance")
    days = moved.groupBy("term", "month", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    amount = (F.col("repaid") + F.col("open_balance") - F.col("paid_out")).cast("double").alias("amount")
    rates = days.select("term", "month", "day", amount).groupBy("term", "month").applyInPandas(_returns, "term int, month date, yearly_return double")
    totals = days.groupBy("term", "month").agg(*[F.sum(c).alias(c) for c in names])
    sizes = loans.groupBy(F.col("term").alias("t"), F.col("month").alias("m")).agg(F.count(F.lit(1)).alias("n_loans"))
    joined = totals.join(sizes, F.col("term").eqNullSafe(F.col("t")) & (F.col("month") == F.col("m")))
    rates = rates.select(F.col("term").alias("r_term"), F.col("month").alias("r_month"), "yearly_return")
    joined = joined.join(rates, F.col("term").eqNullSafe(F.col("r_term")) & (F.col("month") == F.col("r_month")))
    profit = (F.col("repaid") + F.col("open_balance") - F.col("paid_out")).cast("double").alias("profit")
    return joined.select(F.col("term").alias("loan_duration"), F.col("month").alias("issue_month"), "n_loans", *[F.col(c).cast("double").alias(c) for c in names], profit, "yearly_return")


NUMBERS = ["loan_duration", "amount", "open_loans", "open_balance", "worst_delay", "earlier_defaults"]


def loans_at_issue(panel: DataFrame, disbursements: DataFrame, *, default_days: int = DEFAULT_DAYS, settled_after: int = 32) -> DataFrame:
    """Every loan issued since the panel began, as it was known that day, with its outcome.

    ``amount`` is what had been paid out by then. The borrower's other debts and earlier defaults come
    from sums per borrower and day. ``label`` is null while the outcome day, ``settled_after`` days past
    the term, lies after the panel's last day, ``anchor``.
    """
    late = F.min(F.when(F.col("delayed_days") > default_days, F.col("report_date"))).alias("default_date")
    span = F.broadcast(panel.agg(F.min("report_date").alias("begin"), F.max("report_date").alias("anchor")))
    loans = panel.groupBy("loan_id", "borrower_id", "country", "loan_start", "loan_duration").agg(late)
    new = loans.join(span, F.col("loan_start") >= F.col("begin")).filter("loan_duration is not null")
    # Defaults per borrower and day, and the days on which the borrower takes a loan, in one running sum.
    events = loans.filter("default_date is not null").select("borrower_id", F.col("default_date").alias("day"), F.lit(1).alias("n")).union(new.select("borrower_id", "loan_start", F.lit(0)))
    events = events.groupBy("borrower_id", "day").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("borrower_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    events = events.select("borrower_id", F.col("day").alias("loan_start"), before.alias("earlier_defaults"))
    debts = borrower_debt_at_issue(panel).select("loan_id", "open_loans", "open_balance", "worst_delay")
    ledger = disbursements.select(F.lower(F.trim("loan_id")).alias("loan_id"), F.to_date("paid_out_at").alias("on"), "amount")
    paid = ledger.join(new.select("loan_id", "loan_start"), "loan_id").filter(F.col("on") <= F.col("loan_start")).groupBy("loan_id").agg(exact_sum("amount").alias("amount"))
    known = new.join(debts, "loan_id", "left").join(paid, "loan_id", "left").join(events, ["borrower_id", "loan_start"], "left")
    outcome = F.date_add("loan_start", F.col("loan_duration") + settled_after)
    label = F.when(outcome <= F.col("anchor"), F.col("default_date").isNotNull().cast("int"))
    return known.select("loan_id", "loan_start", "anchor", outcome.alias("outcome_day"), F.coalesce("country", F.lit("")).alias("country"), *NUMBERS, label.alias("label")).fillna(0, NUMBERS)


def fit_underwriting(train: DataFrame, *, seed: int = 42) -> PipelineModel | None:
    """A shallow random forest of the label; None if ``train`` lacks one of its two values."""
    if train.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=4, minInstancesPerNode=20, featureSubsetStrategy="0.6", maxBins=64, seed=seed)
    return Pipeline(stages=[StringIndexer(inputCol="country", outputCol="country_number", handleInvalid="keep"), VectorAssembler(inputCols=[*NUMBERS, "country_number"], outputCol="features"), forest]).fit(train)


def newest_loans(loans: DataFrame, days: int = 120) -> tuple[DataFrame, DataFrame]:
    """The loans to learn from, settled before the last ``days`` days, and those issued in these days."""
    since = F.date_sub("anchor", days)
    return loans.filter((F.col("outcome_day") < since) & F.col("label").isNotNull()), loans.filter(F.col("loan_start") >= since)


def underwriting_scores(model: PipelineModel | None, loans: DataFrame) -> DataFrame:
    """The probability of default of each loan, null without a model; ``split`` tells if its outcome is known."""
    split = F.when(F.col("label").isNotNull(), "test").otherwise("score").alias("split")
    if model is None:
        return loans.select("loan_id", "loan_start", split, "label", F.lit(None).cast("double").alias("probability"))
    return model.transform(loans).select("loan_id", "loan_start", split, "label", vector_to_array("probability")[1].alias("probability"))
