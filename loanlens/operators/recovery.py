"""Recovery reports: daily portfolio recovery rate and per-loan recovery with running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum, round_half_away

_DEC = "decimal(38,6)"


def recovery_rate(repayment: str | Column, balance: str | Column, *, places: int = 4) -> Column:
    """``round(repayment * 100 / balance, places)`` when the balance is positive, else 0."""
    r = F.col(repayment) if isinstance(repayment, str) else repayment
    b = F.col(balance) if isinstance(balance, str) else balance
    return F.when(b > 0, round_half_away(r * 100.0 / b, places)).otherwise(F.lit(0.0))


def daily_totals(base: DataFrame) -> DataFrame:
    """Summed repayments and balances per report date (null dates form one group)."""
    return base.groupBy("report_date").agg(
        exact_sum("repayment").alias("daily_repayments"),
        exact_sum("balance").alias("daily_balance"),
    )


def portfolio_recovery(base: DataFrame, *, rows: int = 21) -> DataFrame:
    """Daily recovery rate with its moving average over the last ``rows`` days present.

    The window has no partition key, but it runs over one row per report date, so its size
    is bounded by the number of days, not by the data volume.
    """
    daily = daily_totals(base).withColumn("recovery_rate", recovery_rate("daily_repayments", "daily_balance"))
    frame = Window.orderBy(F.col("report_date").asc_nulls_first()).rowsBetween(-(rows - 1), 0)
    return daily.select(
        "report_date",
        "daily_repayments",
        "daily_balance",
        "recovery_rate",
        round_half_away(F.avg("recovery_rate").over(frame), 4).alias("recovery_rate_3week_ma"),
        F.count(F.lit(1)).over(frame).alias("window_size"),
    ).orderBy(F.col("report_date").asc_nulls_first())


def running_totals(
    df: DataFrame,
    *,
    group: str,
    date: str,
    row_order: list[str],
    values: dict[str, str],
    prefix_len: int = 2,
    source: DataFrame | None = None,
) -> DataFrame:
    """Running sums of ``values`` per ``group`` in (``date`` nulls first, ``row_order``) order.

    One group may hold a large share of all rows, so a single window over the group would
    run in one task. The prefix sum is instead built in two levels, each on bounded data:

    1. totals per (group, date, id prefix), cumulated over dates and prefixes within the group, where
       the prefix is the first ``prefix_len`` characters of ``row_order[0]``;
    2. the rows of one (group, date, prefix) cell, cumulated in row order.

    Ordering by the first ``row_order`` column is the same as ordering by its prefix first,
    so the two levels add up to the plain running sum in that order. Sums of money are
    exact decimals, those of whole numbers are longs; an output is null while no non-null value has been seen.
    ``values`` maps output names to input columns. ``source`` has the same rows before ``df`` moved
    them, if it did; totals are taken from there.

    A null date is a day before all others, so that rows and totals meet by plain equality and the rows stay where they are.
    """
    first = row_order[0]

    def with_cells(rows: DataFrame) -> DataFrame:
        cell = F.substring(F.coalesce(F.col(first), F.lit("")), 1, prefix_len)
        return rows.withColumns({"_cell": cell, "_day": F.coalesce(F.unix_date(date), F.lit(-(2**31)))})

    keyed = with_cells(df)
    whole = {c for c, kind in df.dtypes if kind in ("tinyint", "smallint", "int", "bigint")}
    amounts = {out: F.col(src).cast("long" if src in whole else _DEC) for out, src in values.items()}

    cell = with_cells(df if source is None else source).groupBy(group, "_day", "_cell").agg(*[F.sum(x).alias(out) for out, x in amounts.items()])
    wc = Window.partitionBy(group).orderBy("_day", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cell.select(
        F.col(group).alias("_g"), F.col("_day").alias("_d"), F.col("_cell").alias("_c"), *[F.sum(out).over(wc).alias(f"_os_{out}") for out in values]
    )
    wr = Window.partitionBy(group, "_day", "_cell").orderBy(*row_order).rowsBetween(Window.unboundedPreceding, 0)
    with_rows = keyed.select("*", *[F.sum(x).over(wr).alias(f"_rs_{out}") for out, x in amounts.items()])
    joined = with_rows.join(offsets, (with_rows[group] == offsets["_g"]) & (with_rows["_day"] == offsets["_d"]) & (with_rows["_cell"] == offsets["_c"]))
    outs = []
    for out in values:
        inside, before = F.col(f"_rs_{out}"), F.col(f"_os_{out}")
        outs.append(F.coalesce(inside + before, inside, before).alias(out))
    return joined.select(*[with_rows[c] for c in df.columns], *outs)


def loan_recovery(lenient: DataFrame, *, prefix_len: int = 2) -> DataFrame:
    """Per-row recovery rate, running repayment and loan-age totals per borrower, worsening flag.

    Rows of a borrower on one date are taken in loan id order (then repayment, days_due,
    balance). The flag compares a row's rate with the previous row of the same loan.
    """
    rated = lenient.withColumn("recovery_rate", recovery_rate("repayment", "balance"))
    # A row's number within its loan tells exact repeats apart, so that the flag and the
    # running sums see them in the same order.
    order = ["loan_id", "repayment", "days_due", "balance", "_nth"]
    wl = Window.partitionBy("borrower_id", "loan_id").orderBy(F.col("report_date").asc_nulls_first(), "repayment", "days_due", "balance")
    prev_rate = F.lag("recovery_rate").over(wl)
    flagged = rated.withColumns({
        "recovery_worsened_flag": F.when(F.col("recovery_rate") < prev_rate, F.lit(1)).otherwise(F.lit(0)), "_nth": F.row_number().over(wl),
    })
    totals = running_totals(
        flagged,
        group="borrower_id",
        date="report_date",
        row_order=order,
        values={"cumulative_repayments": "repayment", "cumulative_days_due": "days_due"},
        prefix_len=prefix_len,
        source=lenient,
    )
    return totals.select(
        "borrower_id",
        "loan_id",
        "report_date",
        "repayment",
        "balance",
        "days_due",
        "recovery_rate",
        F.col("cumulative_repayments").cast("double").alias("cumulative_repayments"),
        F.col("cumulative_days_due").cast("long").alias("cumulative_days_due"),
        "recovery_worsened_flag",
    ).orderBy("borrower_id", "loan_id", F.col("report_date").asc_nulls_first())
