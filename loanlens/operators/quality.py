"""Data-quality profiling of the raw snapshot table.

Every check is an aggregation or a filter; checks that need an order within a loan first
collapse the rows to one per (loan, day), so a blank or padded id that gathers many rows
never turns into one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions import exact_sum, parse_date_text
from loanlens.operators.ranking import exact_percentiles
from loanlens.schema import NUMERIC_COLUMNS, SNAPSHOT_COLUMNS


def null_counts(raw: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``n_null`` (empty text is not null)."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in raw.columns)
    return counts.selectExpr(f"stack({len(raw.columns)}, {pairs}) AS (column_name, n_null)")


def null_rows(raw: DataFrame, column: str = "outstanding_balance") -> DataFrame:
    """Rows where ``column`` is null, unchanged."""
    return raw.filter(F.col(column).isNull())


def loan_history(raw: DataFrame, loan_id: str | Column) -> DataFrame:
    """One loan's rows (exact id match) in report-text order, then arrival order.

    ``loan_id`` may be a literal or a column of a single-row DataFrame already joined in.
    """
    cond = F.col("loan_id") == (F.lit(loan_id) if isinstance(loan_id, str) else loan_id)
    return raw.filter(cond).orderBy("report_date_local", "received_at")


def loan_with_most_rows(raw: DataFrame) -> DataFrame:
    """One row, ``loan_id``: the non-blank id with the most rows (smallest id on ties)."""
    counts = raw.filter(F.col("loan_id").isNotNull() & (F.trim("loan_id") != "")).groupBy("loan_id").count()
    return counts.orderBy(F.col("count").desc(), "loan_id").limit(1).select(F.col("loan_id").alias("_pick"))


def history_of_busiest_loan(raw: DataFrame) -> DataFrame:
    """:func:`loan_history` of :func:`loan_with_most_rows`, computed without leaving Spark."""
    pick = loan_with_most_rows(raw)
    return raw.join(F.broadcast(pick), raw["loan_id"] == pick["_pick"], "left_semi").orderBy(
        "report_date_local", "received_at"
    )


def _simple_type(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def schema_profile(raw: DataFrame) -> DataFrame:
    """Per column: declared type name, non-null count and row count."""
    counts = raw.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in raw.columns])
    parts = ", ".join(f"'{f.name}', '{_simple_type(f.dataType)}', `{f.name}`" for f in raw.schema.fields)
    return counts.selectExpr(
        f"stack({len(raw.columns)}, {parts}) AS (column_name, data_type, n_non_null)", "_n AS n_rows"
    )


def duplicate_count(raw: DataFrame, *, arrival: str = "received_at") -> DataFrame:
    """``n_duplicates``: rows minus distinct rows ignoring ``arrival``; ``n_exact``: counting it.

    Nulls compare equal (grouping semantics). Two chained aggregations, no join.
    """
    content = [c for c in raw.columns if c != arrival]
    exact = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    by_content = exact.groupBy(*content).agg(F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return by_content.agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_duplicates"),
        (F.sum("_rows") - F.sum("_versions")).alias("n_exact"),
    )


def numeric_summary(df: DataFrame, columns: list[str] | None = None, *, keys: tuple[str, ...] = ()) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    Columns are stacked into (``column_name``, value) so one aggregation covers all of them.
    Quartiles are exact and computed by :func:`exact_percentiles`, which spreads each column
    over all range partitions instead of merging one buffer per column in a single task.
    A column without values has a row with ``n`` 0. With ``keys`` the summary is per key.
    """
    columns = columns or NUMERIC_COLUMNS
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(*keys, f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    group = [*keys, "column_name"]
    out = long.groupBy(*group).agg(
        F.count("value").alias("n"),
        (exact_sum("value") / F.nullif(F.count("value"), F.lit(0))).alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_percentiles(long.filter(F.col("value").isNotNull()), group, "value", [0.25, 0.5, 0.75])
    return out.join(quart, group, "left").select(
        *keys,
        "column_name",
        "n",
        "mean",
        "std",
        "min",
        F.col("_p0").alias("p25"),
        F.col("_p1").alias("p50"),
        F.col("_p2").alias("p75"),
        "max",
    )


def date_order_violations(raw: DataFrame) -> DataFrame:
    """Rows whose issue text sorts after the report text (compared as text)."""
    return raw.filter(
        F.col("loan_issued_at").isNotNull()
        & F.col("report_date_local").isNotNull()
        & (F.col("loan_issued_at") > F.col("report_date_local"))
    )


def report_gaps(raw: DataFrame) -> DataFrame:
    """Rows whose report date does not follow the loan's previous report by exactly one day.

    Rows of one loan and date are interchangeable: the first takes the step from the
    previous date, the others a step of 0. So rows collapse to (loan, date, count), the
    window runs over one row per loan and day, and the repeats are re-expanded.
    """
    dated = raw.filter(F.col("loan_id").isNotNull()).select("loan_id", parse_date_text("report_date_local").alias("d"))
    per_day = dated.filter(F.col("d").isNotNull()).groupBy("loan_id", "d").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("loan_id").orderBy("d")
    stepped = per_day.withColumn("step", F.datediff("d", F.lag("d").over(w)))
    first = stepped.filter(F.col("step").isNotNull() & (F.col("step") != 1)).select(
        "loan_id", F.col("d").alias("report_date"), F.col("step").alias("date_diff")
    )
    repeats = stepped.filter(F.col("n") > 1).select(
        "loan_id",
        F.col("d").alias("report_date"),
        F.explode(F.array_repeat(F.lit(0), (F.col("n") - 1).cast("int"))).alias("date_diff"),
    )
    return first.unionByName(repeats)


def gap_loan_count(gaps: DataFrame) -> DataFrame:
    """One row, ``n_loans``: distinct loan ids among the gap rows."""
    return gaps.agg(F.countDistinct("loan_id").alias("n_loans"))


def _filled_id(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def quality_scorecard(raw: DataFrame) -> DataFrame:
    """Per raw report-date text: rows, invalid keys, bad dates, bad amounts, repeats, late rows.

    Rows first collapse to distinct contents (ignoring arrival time) with their counts;
    the scorecard is then a second aggregation, so repeats need no join.
    """
    content = [c for c in raw.columns if c != "received_at"]
    rd = parse_date_text("report_date_local")
    late = F.when(F.col("received_at") > F.date_add(rd, 1).cast("timestamp_ntz"), 1).otherwise(0)
    versions = raw.groupBy(*content).agg(F.count(F.lit(1)).alias("_c"), F.sum(late).alias("_late"))
    key_ok = (
        _filled_id("borrower_id")
        & _filled_id("loan_id")
        & F.col("loan_issued_at").isNotNull()
        & (F.col("loan_issued_at") != "")
        & F.col("report_date_local").isNotNull()
        & (F.col("report_date_local") != "")
    )

    def bad_text(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "") & parse_date_text(c).isNull()

    bad_date = bad_text("report_date_local") | bad_text("loan_issued_at")
    bad_amount = (
        F.col("outstanding_balance").isNull()
        | (F.col("outstanding_balance") < 0)
        | F.col("repaid_amount_day").isNull()
        | (F.col("repaid_amount_day") < 0)
    )
    c = F.col("_c")
    return versions.groupBy("report_date_local").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(~key_ok, c).otherwise(0)).cast("long").alias("bad_key"),
        F.sum(F.when(bad_date, c).otherwise(0)).cast("long").alias("bad_date"),
        F.sum(F.when(bad_amount, c).otherwise(0)).cast("long").alias("bad_amount"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated"),
        F.sum("_late").cast("long").alias("late"),
    )


def snapshot_restatements(raw: DataFrame, *, arrival: str = "received_at") -> DataFrame:
    """Loan report days delivered more than once with differing values."""
    key = ["loan_id", "report_date_local"]
    content = [c for c in raw.columns if c != arrival]
    versions = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_c"), F.min(arrival).alias("_first"), F.max(arrival).alias("_last")
    )
    grouped = versions.groupBy(*key).agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.min("outstanding_balance").alias("balance_min"),
        F.max("outstanding_balance").alias("balance_max"),
    )
    return grouped.filter(F.col("n_versions") >= 2)


def arrival_lag_days(report_date: Column, arrived: Column) -> Column:
    """Whole days from report-date midnight to ``arrived``, truncated toward zero."""
    days = F.datediff(F.to_date(arrived), report_date)
    secs = F.hour(arrived) * 3600 + F.minute(arrived) * 60 + F.second(arrived)
    micros_left = F.date_format(arrived, "SSSSSS").cast("int")
    within_day = (secs > 0) | (micros_left > 0)
    return F.when((days < 0) & within_day, days + 1).otherwise(days)


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Per report date: rows, rows landing more than a day late, worst lag, late share."""
    rows = raw.select(parse_date_text("report_date_local").alias("report_date"), "received_at").filter(
        F.col("report_date").isNotNull()
    )
    lag = arrival_lag_days(F.col("report_date"), F.col("received_at"))
    out = rows.withColumn("lag_days", lag).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") > 1).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n_rows"))
