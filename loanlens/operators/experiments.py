"""Balanced A/B assignment and the checks that the arms are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum, round_half_away
from loanlens.operators.quality import numeric_summary
from loanlens.operators.ranking import rank_within, seeded_hash


def _arm(rank: str = "rank"):
    return F.when(F.col(rank) % 2 == 1, F.lit("A")).otherwise(F.lit("B"))


def ab_split(raw: DataFrame, *, seed: int = 42, strata: str = "country", weight: str = "outstanding_balance") -> DataFrame:
    """Deal snapshot rows to arms A, B, A, ... by weight (largest first) within each stratum.

    Rows without a stratum are dropped and a null weight counts as 0. Equal weights are
    ordered by a seeded hash of the row's ids and report day, then by the other raw
    columns, so reruns give the same assignment whatever the partitioning.
    """
    rows = raw.filter(F.col(strata).isNotNull()).withColumn("balance", F.coalesce(F.col(weight), F.lit(0.0)))
    rows = rows.withColumn("_h", seeded_hash(seed, "borrower_id", "loan_id", "report_date_local"))
    order = [F.col("balance").desc(), F.col("_h").asc()] + [
        F.col(c).asc_nulls_first()
        for c in (weight, "repaid_amount_day", "days_past_due", "loan_duration", "loan_issued_at", "received_at")
    ]
    ranked = rank_within(rows, [strata], order)
    return ranked.select("borrower_id", "loan_id", strata, "report_date_local", "balance", _arm().alias("arm"))


def borrower_ab_split(units: DataFrame, *, seed: int = 42) -> DataFrame:
    """Deal whole borrowers to arms by ``total_outstanding`` (largest first) within country.

    ``units`` has one row per borrower with ``borrower_id``, ``country`` and
    ``total_outstanding``; ties are ordered by a seeded hash of the borrower id.
    """
    keyed = units.withColumn("_h", seeded_hash(seed, "borrower_id"))
    ranked = rank_within(keyed, ["country"], [F.col("total_outstanding").desc(), F.col("_h").asc(), F.col("borrower_id")])
    return ranked.select("borrower_id", "country", "total_outstanding", _arm().alias("arm"))


def ab_balance_check(split: DataFrame) -> DataFrame:
    """Rows, distinct borrower ids and summed balance per arm."""
    return split.groupBy("arm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("borrower_id").alias("n_borrowers"),
        exact_sum("balance").alias("debt"),
    )


def ab_debt_gap(split: DataFrame) -> DataFrame:
    """``|A - B| / ((A + B) / 2) * 100`` over the arms' summed balances; null when A + B is 0."""
    sums = split.agg(
        F.coalesce(exact_sum(F.when(F.col("arm") == "A", F.col("balance"))), F.lit(0.0)).alias("a"),
        F.coalesce(exact_sum(F.when(F.col("arm") == "B", F.col("balance"))), F.lit(0.0)).alias("b"),
    )
    total = F.col("a") + F.col("b")
    return sums.select(
        F.when(total != 0, F.abs(F.col("a") - F.col("b")) / (total / 2.0) * 100.0).alias("debt_diff_pct")
    )


def _country_counts(split: DataFrame) -> DataFrame:
    counts = split.groupBy("arm", "country").agg(F.count(F.lit(1)).alias("_n"))
    # One row per arm and country: the window runs over a handful of rows.
    return counts.withColumn("_share", F.col("_n") / F.sum("_n").over(Window.partitionBy("arm")))


def ab_country_shares(split: DataFrame) -> DataFrame:
    """Share of each country's rows within each arm, 3 places, halves away from zero."""
    return _country_counts(split).select("arm", "country", round_half_away("_share", 3).alias("share"))


def ab_country_pivot(split: DataFrame) -> DataFrame:
    """Unrounded country shares of arm A and arm B side by side; 0 where a country is absent."""
    shares = _country_counts(split)
    wide = shares.groupBy("country").pivot("arm", ["A", "B"]).agg(F.first("_share"))
    return wide.select(
        "country",
        F.coalesce(F.col("A"), F.lit(0.0)).alias("share_a"),
        F.coalesce(F.col("B"), F.lit(0.0)).alias("share_b"),
    )


def ab_balance_summary(split: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of balance per arm."""
    return numeric_summary(split, ["balance"], keys=("arm",)).drop("column_name")


def borrower_arms(panel: DataFrame, *, days: int = 28) -> DataFrame:
    """``(borrower_id, country, owed, start, arm)``: borrowers who owed something ``days`` before the panel's last day.

    They are dealt to arms A, B, A, ... by what they owed that day, largest first, within their country.
    """
    start = F.broadcast(panel.agg(F.date_sub(F.max("report_date"), days).alias("start")))
    units = panel.join(start, F.col("report_date") == F.col("start")).groupBy("borrower_id", "start").agg(
        F.max("country").alias("country"), round_half_away(F.coalesce(exact_sum("balance"), F.lit(0.0)), 2).alias("owed")
    )
    ranked = rank_within(units.filter("owed > 0 and country is not null"), ["country"], [F.col("owed").desc(), F.col("borrower_id").asc()])
    return ranked.select("borrower_id", "country", "owed", "start", _arm().alias("arm"))


def ab_test_readout(panel: DataFrame, arms: DataFrame, *, delay_days: int = 10, z: float = 1.96) -> DataFrame:
    """Difference between the arms in what borrowers repaid since the start, and in the share that ran late.

    The interval is that of two means with unequal variances; it is null if an arm has under two borrowers.
    """
    late = (F.col("balance") > 0) & (F.col("delayed_days") > delay_days)
    since = panel.join(arms.select("borrower_id", "start"), "borrower_id").filter(F.col("report_date") > F.col("start")).groupBy("borrower_id").agg(
        exact_sum("repayment").alias("repaid"), F.max(F.coalesce(late, F.lit(False)).cast("double")).alias("late")
    )
    units = arms.join(since, "borrower_id", "left").fillna(0.0, ["repaid", "late"])
    rows = units.select("arm", F.inline(F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(c).alias("x")) for c in ("repaid", "late")])))
    sides = {side: F.when(F.col("arm") == side.upper(), F.col("x")) for side in ("a", "b")}
    found = rows.groupBy("outcome").agg(*[f(x).alias(f"{name}_{side}") for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp)) for side, x in sides.items()])
    difference, spread = F.col("mean_b") - F.col("mean_a"), z * F.sqrt(F.col("var_a") / F.col("n_a") + F.col("var_b") / F.col("n_b"))
    return found.select("outcome", "n_a", "n_b", "mean_a", "mean_b", difference.alias("difference"), (difference - spread).alias("lower"), (difference + spread).alias("upper"))
