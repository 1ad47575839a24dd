"""Alerts for short-term loans that miss a weekly repayment, kept right however late lines arrive.

The stream keeps each loan's report days as state: whether a payment came in, and the balance. A
late line can fill a gap, show a payment or raise the known term, so every change of a loan works
its alert out anew, and an alert that no longer holds is withdrawn. Only the greatest values of a day
count, so replayed lines change nothing and need no memory of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanlens.operators.cleaning import clean_snapshots
from loanlens.schema import FEED_SCHEMA
from loanlens.session import exists, ship_package
from loanlens.streaming.feed import classify_lines, feed_paths

SHORT_TERM = 60
RUN_DAYS = 7
ALERT = "loan_id string, borrower_id string, missed_to int, balance double"
#: What is known of a loan, its days in order, and the alert that stands.
STATE = "term int, borrower_id string, days array<int>, paid array<boolean>, balances array<double>, missed_to int, balance double, named string"


def missed_run(days: dict[int, tuple[bool, float]], run_days: int = RUN_DAYS) -> tuple[int, float] | tuple[None, None]:
    """Last day and balance of the earliest ``run_days`` successive days without a payment that end with a balance above 0.

    ``days`` maps day numbers to whether a payment came in and to the balance.
    """
    run, before = 0, None
    for day in sorted(days):
        paid, balance = days[day]
        run = 0 if paid else run + 1 if before == day - 1 else 1
        before = day
        if run >= run_days and balance > 0:
            return day, balance
    return None, None


def follow_loan(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a loan's new rows to its state; yield its alert if that changed, with nulls if it is withdrawn."""
    term, borrower, days, alert = -1, "", {}, (None, None, None)
    if state.exists:
        term, borrower, known, paid, balances, *alert = state.get
        days = dict(zip(known, zip(paid, balances)))
    for rows in batches:
        term, borrower = max(term, int(rows["term"].max())), max(borrower, rows["borrower_id"].max())
        for day, pays, owed in zip(rows["day"].tolist(), rows["paid"].tolist(), rows["balance"].tolist()):
            paid, balance = days.get(day, (False, 0.0))
            days[day] = (paid or pays, max(balance, owed))
    missed_to, balance = missed_run(days) if 0 <= term <= SHORT_TERM else (None, None)
    now = (missed_to, balance, borrower if missed_to is not None else None)
    order = sorted(days)
    state.update((term, borrower, order, [days[d][0] for d in order], [days[d][1] for d in order], *now))
    if now != tuple(alert):
        yield pd.DataFrame({"loan_id": [key[0]], "borrower_id": [now[2]], "missed_to": pd.array([missed_to], "Int32"), "balance": [balance]})


def loan_days(lines: DataFrame) -> DataFrame:
    """The feed's usable rows: loan, borrower, term (-1 if not given), day number, whether it was paid, balance."""
    good = classify_lines(lines).filter((F.col("kind") == "data") & F.col("malformed").isNull())
    rows = clean_snapshots(good, carry=("loan_duration",)).filter("report_date is not null")
    return rows.select(
        F.lower("loan_id").alias("loan_id"), "borrower_id", F.coalesce("loan_duration", F.lit(-1)).alias("term"),
        F.unix_date("report_date").alias("day"), (F.col("repayment") > 0).alias("paid"), "balance",
    )


def run_missed_payments(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> str:
    """Process every feed file that landed since the last call; returns the folder of alert changes.

    Each micro-batch writes a folder of its own, which a repeat after a failure writes again.
    """
    ship_package(spark)
    paths = feed_paths(spark, source)
    changes = f"{paths['alerts']}-missed"
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = loan_days(reader.parquet(source)).groupBy("loan_id").applyInPandasWithState(follow_loan, ALERT, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    stream = alerts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{paths['checkpoint']}-missed")
    stream.trigger(availableNow=True).start().awaitTermination()
    if not exists(spark, changes):
        write(spark.createDataFrame([], ALERT), -1)
    return changes


def missed_payments(spark: SparkSession, changes: str) -> DataFrame:
    """The alerts that stand: each loan's newest change, unless that withdrew the alert."""
    newest = spark.read.parquet(changes).groupBy("loan_id").agg(F.max_by(F.struct("borrower_id", "missed_to", "balance"), "batch_id").alias("a"))
    day = F.date_from_unix_date("a.missed_to")
    return newest.filter("a.missed_to is not null").select(
        "loan_id", "a.borrower_id", F.date_sub(day, RUN_DAYS - 1).alias("missed_from"), day.alias("missed_to"), "a.balance"
    )
