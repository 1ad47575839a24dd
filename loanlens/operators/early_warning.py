"""Early warning: which loans still within term will soon run late, from how they repay.

Every day is described only by what its loan reported up to that day, and the model learns only from
days whose labels were complete before the test period began.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.panel import days_until_late
from loanlens.operators.ranking import dealt_evenly

FEATURES = ["days_left", "loan_duration", "loan_age", "owed", "owed_share", "days_since_payment", "payments_a_week", "still_owed_at_term", "grown"]


def repayment_features(panel: DataFrame) -> DataFrame:
    """``panel`` plus :data:`FEATURES`: the loan's repayment behaviour from its first report up to that day.

    ``still_owed_at_term`` is the share of the first balance that would be left at the end of the term if
    the loan went on paying as it has so far. Where no balance is known yet, shares are -1.
    """
    so_far = Window.partitionBy("loan_id").orderBy("report_date")
    paid = F.col("repayment") > 0
    known = panel.withColumns({
        "owed": F.coalesce(F.last("balance", ignorenulls=True).over(so_far), F.lit(-1.0)),
        "opening": F.first(F.when(F.col("balance") > 0, F.col("balance")), ignorenulls=True).over(so_far),
        "paid": F.coalesce(F.sum("repayment").over(so_far), F.lit(0.0)), "payments": F.count(F.when(paid, 1)).over(so_far),
        "last_paid": F.max(F.when(paid, F.col("loan_age"))).over(so_far), "watched": F.col("loan_age") - F.min("loan_age").over(so_far) + 1,
        "highest": F.max("balance").over(so_far),
    })
    days_left = F.greatest(F.col("loan_duration") - F.col("loan_age"), F.lit(0))

    def share(amount):
        return F.coalesce(amount / F.col("opening"), F.lit(-1.0))

    return known.withColumns({
        "days_left": F.coalesce(days_left, F.lit(-1)), "owed_share": share(F.col("owed")),
        "days_since_payment": F.col("loan_age") - F.coalesce("last_paid", F.col("loan_age") - F.col("watched")),
        "payments_a_week": F.col("payments") * 7 / F.col("watched"),
        "still_owed_at_term": share(F.greatest(F.col("owed") - F.col("paid") / F.col("watched") * days_left, F.lit(0.0))),
        "grown": share(F.col("highest")),
    }).drop("opening", "paid", "payments", "last_paid", "watched", "highest")


def labelled_days(panel: DataFrame, *, late_days: int = 10, horizon: int = 30) -> DataFrame:
    """Days within term with features, and ``label``: 1 if the loan is over ``late_days`` late within ``horizon`` days.

    The label is null where the panel ends before the horizon does. ``anchor`` is the panel's last day.
    """
    days = repayment_features(panel).withColumn("ahead", days_until_late(late_days)).join(F.broadcast(panel.agg(F.max("report_date").alias("anchor"))))
    label = F.when(F.col("report_date") <= F.date_sub("anchor", horizon), F.coalesce(F.col("ahead") <= horizon, F.lit(False)).cast("int"))
    return days.filter("delayed_days = 0").select("loan_id", "report_date", "anchor", *FEATURES, label.alias("label"))


def fit_early_warning(train: DataFrame, *, seed: int = 42) -> PipelineModel | None:
    """A random forest of the label; None if ``train`` lacks one of its two values."""
    if train.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, minInstancesPerNode=20, subsamplingRate=0.7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(dealt_evenly(train))


def early_warning_scores(days: DataFrame, *, horizon: int = 30, seed: int = 42) -> DataFrame:
    """The probability of running late for the newest days of :func:`labelled_days`.

    With the last day as anchor, days of the last ``horizon`` days are to ``score``, those of the
    ``horizon`` before are the ``test`` period, and the model learns from what lies another
    ``horizon`` before that, so that no label of a training day looks into the test period.
    ``days`` is read several times and should be a written table. Without both label values among
    the training days, probabilities are null.
    """
    model = fit_early_warning(days.filter(F.col("report_date") <= F.date_sub("anchor", 3 * horizon)), seed=seed)
    recent = days.filter(F.col("report_date") > F.date_sub("anchor", 2 * horizon))
    split = F.when(F.col("report_date") <= F.date_sub("anchor", horizon), "test").otherwise("score")
    if model is None:
        return recent.select("loan_id", "report_date", split.alias("split"), "label", F.lit(None).cast("double").alias("probability"))
    scored = model.transform(recent)
    return scored.select("loan_id", "report_date", split.alias("split"), "label", vector_to_array("probability")[1].alias("probability"))
