"""How loans run their course: repayment, payoff, reconciliation with payouts, and who owes the most.

All reports start from the loan day panel (:func:`loanlens.operators.panel.loan_day_panel`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import exact_sum, round_half_away
from loanlens.operators.losses import paid_out


def payoff_survival(panel: DataFrame) -> DataFrame:
    """Share of loans not yet paid off, by term and loan age: a Kaplan-Meier estimate with late entry.

    A loan is watched from its first known balance until that is first 0, or until its last day. How
    many are at risk at an age follows from how many entered and left before it, so loans are counted
    per age once and never joined with the ages that they live through.
    """
    days = panel.filter("balance is not null and loan_duration is not null")
    paid = F.min(F.when(F.col("balance") == 0, F.col("loan_age")))
    loans = days.groupBy("loan_id", "loan_duration").agg(F.min("loan_age").alias("entry"), paid.alias("paid"), F.max("loan_age").alias("last"))
    loans = loans.filter("paid is null or paid > entry")
    moves = F.inline(F.array(
        F.struct(F.col("entry").alias("loan_age"), F.lit(1).alias("entered"), F.lit(0).alias("left"), F.lit(0).alias("paid_off")),
        F.struct(F.coalesce("paid", "last").alias("loan_age"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.col("paid").isNotNull().cast("int").alias("paid_off")),
    ))
    ages = loans.select("loan_duration", moves).groupBy("loan_duration", "loan_age").agg(
        (F.sum("entered") - F.sum("left")).alias("change"), F.sum("paid_off").alias("n_paid_off")
    )
    by_age = Window.partitionBy("loan_duration").orderBy("loan_age")
    ages = ages.withColumn("n_at_risk", F.sum("change").over(by_age.rowsBetween(Window.unboundedPreceding, -1))).filter("n_paid_off > 0")
    share = F.product(1 - F.col("n_paid_off") / F.col("n_at_risk")).over(by_age)
    return ages.select("loan_duration", "loan_age", "n_at_risk", "n_paid_off", share.alias("unpaid_share"))


def loan_balance_reconciliation(panel: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Per loan: the change of its balance that neither repayments nor top-ups explain, and whether it reopened.

    Repayments and top-ups count from the day after the first known balance to the day of the last.
    """
    known, loan = F.when(F.col("balance").isNotNull(), F.col("report_date")), Window.partitionBy("loan_id")
    days = panel.withColumns({"first_report": F.min(known).over(loan), "last_report": F.max(known).over(loan)})
    days = days.filter(F.col("report_date").between(F.col("first_report"), F.col("last_report")))
    loans = days.groupBy("loan_id", "first_report", "last_report").agg(
        F.max(F.when(F.col("report_date") == F.col("first_report"), F.col("balance"))).alias("opening_balance"),
        F.max(F.when(F.col("report_date") == F.col("last_report"), F.col("balance"))).alias("closing_balance"),
        F.coalesce(exact_sum(F.when(F.col("report_date") > F.col("first_report"), F.col("repayment"))), F.lit(0.0)).alias("repaid"),
        F.min(F.when(F.col("balance") == 0, F.col("report_date"))).alias("emptied"), F.max(F.when(F.col("balance") > 0, F.col("report_date"))).alias("owing"),
    )
    top_ups = paid_out(disbursements, "top_up").join(loans.select("loan_id", "first_report", "last_report"), "loan_id")
    top_ups = top_ups.filter((F.col("paid_on") > F.col("first_report")) & (F.col("paid_on") <= F.col("last_report")))
    loans = loans.join(top_ups.groupBy("loan_id").agg(exact_sum("amount").alias("topped_up")), "loan_id", "left").fillna(0.0, ["topped_up"])
    change = F.col("closing_balance") - F.col("opening_balance") - F.col("topped_up") + F.col("repaid")
    return loans.select(
        "loan_id", "first_report", "last_report", "opening_balance", "closing_balance", "repaid", "topped_up",
        round_half_away(change, 2).alias("unexplained"), F.coalesce(F.col("owing") > F.col("emptied"), F.lit(False)).alias("reopened"),
    )


def cohort_recovery_curves(panel: DataFrame) -> DataFrame:
    """Repayments so far as a share of the first balance, by issue month and weeks since issue.

    Every week between a cohort's least and greatest reported one has a row. Loans that never
    report a balance above 0 are left out.
    """
    first = F.min(F.when(F.col("balance") > 0, F.struct("report_date", "balance"))).over(Window.partitionBy("loan_id"))
    days = panel.withColumn("first", first).filter("first is not null")
    opening = F.when(F.col("report_date") == F.col("first.report_date"), F.col("first.balance"))
    weeks = days.groupBy(F.trunc("loan_start", "month").alias("issue_month"), F.floor(F.col("loan_age") / 7).cast("int").alias("week")).agg(
        F.count(opening).alias("n"), F.sum(opening.cast("decimal(28,6)")).alias("opening"), F.sum(F.col("repayment").cast("decimal(28,6)")).alias("paid")
    )
    cohorts = weeks.groupBy("issue_month").agg(
        F.sum("n").alias("n_loans"), F.sum("opening").cast("double").alias("first_balance"), F.sequence(F.min("week"), F.max("week")).alias("weeks")
    )
    grid = cohorts.select("issue_month", "n_loans", "first_balance", F.explode("weeks").alias("week")).join(weeks, ["issue_month", "week"], "left")
    repaid = F.coalesce(F.sum("paid").over(Window.partitionBy("issue_month").orderBy("week")).cast("double"), F.lit(0.0))
    return grid.select("issue_month", "week", "n_loans", "first_balance", repaid.alias("repaid")).withColumn("repaid_share", F.col("repaid") / F.col("first_balance"))


def exposure_concentration(panel: DataFrame, *, buckets: int = 32) -> DataFrame:
    """How much of each country's daily exposure its largest 1, 10 and 100 borrowers hold, with a Herfindahl index.

    The largest 100 are found among the largest 100 of each of ``buckets`` hash buckets, so no task
    sees more than a bucket of a country's borrowers, however many there are.
    """
    group = ["report_date", "country"]
    borrowers = panel.groupBy(*group, "borrower_id").agg(F.sum(F.coalesce("balance", F.lit(0.0)).cast("decimal(28,6)")).cast("double").alias("owed"))
    totals = borrowers.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_borrowers"), exact_sum("owed").alias("exposure"), F.sum(F.col("owed") * F.col("owed")).alias("squares")
    )
    largest = borrowers.withColumn("part", F.pmod(F.hash("borrower_id"), F.lit(buckets)))
    for within in ([*group, "part"], group):
        order = Window.partitionBy(*within).orderBy(F.desc("owed"), "borrower_id")
        largest = largest.withColumn("place", F.row_number().over(order)).filter("place <= 100")
    sums = [exact_sum(F.when(F.col("place") <= n, F.col("owed"))).alias(f"top{n}") for n in (1, 10, 100)]
    tops = largest.groupBy(F.col("report_date").alias("day"), F.col("country").alias("of")).agg(*sums)
    joined = totals.join(tops, (F.col("report_date") == F.col("day")) & F.col("country").eqNullSafe(F.col("of")))
    owing = F.col("exposure") > 0
    return joined.select(
        *group, "n_borrowers", "exposure", *[F.when(owing, F.col(f"top{n}") / F.col("exposure")).alias(f"top{n}_share") for n in (1, 10, 100)],
        F.when(owing, F.col("squares") / (F.col("exposure") * F.col("exposure"))).alias("herfindahl"),
    )


def expected_repayments(panel: DataFrame, *, weeks: int = 8, open_days: int = 7) -> DataFrame:
    """What every open loan should repay in each of the coming ``weeks``, by how similar loans repaid.

    Similar are all loans of the same term at the same age in weeks. Their rates come from days that
    lie far enough back for all coming weeks to be known, each with the repayments that followed it.
    """
    anchor = F.broadcast(panel.agg(F.max("report_date").alias("anchor")))
    days = panel.join(anchor).withColumns({"age_week": F.floor(F.col("loan_age") / 7), "day": F.unix_date("report_date")})
    by_day = Window.partitionBy("loan_id").orderBy("day")
    after = {f"week_{w}": F.coalesce(F.sum("repayment").over(by_day.rangeBetween(7 * w - 6, 7 * w)), F.lit(0.0)) for w in range(1, weeks + 1)}
    past = days.withColumns(after).filter((F.col("balance") > 0) & (F.col("report_date") <= F.date_sub("anchor", 7 * weeks)))
    rates = past.groupBy("loan_duration", "age_week").agg(F.array(*[F.sum(c) / F.sum("balance") for c in after]).alias("rates"))
    known = F.max(F.when(F.col("balance").isNotNull(), F.struct("report_date", "balance")))["balance"].alias("balance")
    loans = days.groupBy("loan_id", "anchor").agg(F.max(F.struct("report_date", "loan_duration", "age_week")).alias("last"), known)
    loans = loans.filter((F.col("last.report_date") > F.date_sub("anchor", open_days)) & (F.col("balance") > 0)).select("loan_id", "last.*", "balance")
    # The rates, a row for each term and age in weeks, stay few.
    coming = loans.join(rates, ["loan_duration", "age_week"], "left").withColumn("week_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    return coming.select("loan_id", "week_ahead", "balance", (F.col("balance") * F.get("rates", F.col("week_ahead") - 1)).alias("expected_repayment"))


def borrower_debt_at_issue(panel: DataFrame, *, open_days: int = 6, default_days: int = 30) -> DataFrame:
    """What each new loan's borrower owed on other loans when it was issued, and whether it then defaulted.

    A report stands for the days after it, up to the loan's next report and for at most ``open_days``.
    Debts are summed per borrower and day in that way, so a borrower's loans are never paired with each other.
    """
    by_day = Window.partitionBy("loan_id").orderBy("report_date")
    reports = panel.withColumns({"owed": F.last("balance", ignorenulls=True).over(by_day), "next": F.lead("report_date").over(by_day)}).filter("owed > 0")
    until = F.least(F.coalesce("next", F.date_add("report_date", open_days)), F.date_add("report_date", open_days))
    standing = reports.select("borrower_id", "owed", "delayed_days", F.explode(F.sequence(F.date_add("report_date", 1), until)).alias("loan_start"))
    debts = standing.groupBy("borrower_id", "loan_start").agg(F.count(F.lit(1)).alias("open_loans"), exact_sum("owed").alias("open_balance"), F.max("delayed_days").alias("worst_delay"))
    loans = panel.groupBy("loan_id", "borrower_id", "loan_start").agg(F.max(F.coalesce(F.col("delayed_days") > default_days, F.lit(False))).alias("defaulted"))
    new = loans.join(F.broadcast(panel.agg(F.min("report_date").alias("first"))), F.col("loan_start") > F.col("first"))
    return new.join(debts, ["borrower_id", "loan_start"], "left").select(
        "loan_id", "borrower_id", "loan_start", F.coalesce("open_loans", F.lit(0)).alias("open_loans"), F.coalesce("open_balance", F.lit(0.0)).alias("open_balance"),
        "worst_delay", "defaulted",
    )


def loan_book_rollforward(panel: DataFrame, disbursements: DataFrame) -> DataFrame:
    """Each country's loan book month by month: from the opening to the closing balance, by cause.

    Every loan contributes a few dated amounts: its balance at each month's end while on the book, what it
    entered and left with, repayments and top-ups. ``other`` is the change that these don't explain.
    """
    amounts = ("closing", "entered", "left_book", "repaid", "topped_up")
    by_day, month = Window.partitionBy("loan_id").orderBy("report_date"), F.trunc("report_date", "month")
    span = panel.agg(F.max("report_date").alias("anchor"))
    days = panel.join(F.broadcast(span)).withColumns({
        "first": F.min("report_date").over(Window.partitionBy("loan_id")), "last": F.max("report_date").over(Window.partitionBy("loan_id")),
        "owed": F.last("balance", ignorenulls=True).over(by_day), "next": F.lead("report_date").over(by_day), "known_before": F.count("balance").over(by_day),
    })

    def booked(rows: DataFrame, month_of: Column, **values: Column) -> DataFrame:
        return rows.select("country", month_of.alias("month"), *[values.get(a, F.lit(None)).cast("decimal(28,6)").alias(a) for a in amounts])

    # A row stands until the day before the next one, and the last row only for its own day.
    until = F.coalesce(F.date_sub("next", 1), F.col("report_date"))
    ends = F.filter(F.sequence(month, F.trunc(until, "month"), F.expr("interval 1 month")), lambda m: F.least(F.last_day(m), F.col("anchor")) <= until)
    closing = days.select("country", "owed", F.explode(ends).alias("month"))
    entered = (F.col("known_before") == 1) & F.col("balance").isNotNull()
    left = F.col("next").isNull() & (F.col("last") < F.least(F.last_day("last"), F.col("anchor")))
    loans = days.groupBy("loan_id", "country", "first", "last").agg(F.lit(1))
    top_ups = paid_out(disbursements, "top_up").join(loans, "loan_id").filter((F.col("paid_on") > F.col("first")) & (F.col("paid_on") <= F.col("last")))
    firsts = panel.groupBy("country").agg(F.trunc(F.min("report_date"), "month").alias("from")).join(F.broadcast(span))
    rows = [
        booked(firsts.select("country", F.explode(F.sequence("from", F.trunc("anchor", "month"), F.expr("interval 1 month"))).alias("month")), F.col("month")),
        booked(closing, F.col("month"), closing=F.col("owed")), booked(days.filter(entered), F.trunc("first", "month"), entered=F.col("balance")),
        booked(days.filter(left), F.trunc("last", "month"), left_book=F.col("owed")),
        booked(days.filter(F.col("report_date") > F.col("first")), month, repaid=F.col("repayment")),
        booked(top_ups, F.trunc("paid_on", "month"), topped_up=F.col("amount")),
    ]
    months = reduce(DataFrame.union, rows).groupBy("country", "month").agg(*[F.coalesce(F.sum(a), F.lit(0)).cast("double").alias(a) for a in amounts])
    months = months.withColumn("opening", F.coalesce(F.lag("closing").over(Window.partitionBy("country").orderBy("month")), F.lit(0.0)))
    other = F.col("closing") - F.col("opening") - F.col("entered") - F.col("topped_up") + F.col("repaid") + F.col("left_book")
    return months.select("country", "month", "opening", "entered", "topped_up", "repaid", "left_book", round_half_away(other, 2).alias("other"), "closing")


def watchlist_periods(panel: DataFrame, *, limit: float = 2000.0, delay_days: int = 10) -> DataFrame:
    """Unbroken runs of days on which a borrower owed over ``limit`` in total and had a loan over ``delay_days`` late.

    Loans are first added up per borrower and calendar day, a report standing for the days until the
    loan's next one. That leaves one row a day for each borrower, however many loans they hold.
    """
    by_day, borrower = Window.partitionBy("loan_id").orderBy("report_date"), Window.partitionBy("borrower_id").orderBy("day")
    reports = panel.withColumns({"owed": F.coalesce(F.last("balance", ignorenulls=True).over(by_day), F.lit(0.0)), "next": F.lead("report_date").over(by_day)})
    until = F.coalesce(F.date_sub("next", 1), F.col("report_date"))
    standing = reports.select("borrower_id", "owed", F.when(F.col("owed") > 0, F.col("delayed_days")).alias("late"), F.explode(F.sequence("report_date", until)).alias("day"))
    days = standing.groupBy("borrower_id", "day").agg(round_half_away(exact_sum("owed"), 2).alias("exposure"), F.max("late").alias("late"))
    days = days.withColumns({"next_day": F.lead("day").over(borrower), "next_exposure": F.lead("exposure").over(borrower)})
    listed = days.filter((F.col("exposure") > limit) & (F.col("late") > delay_days))
    runs = listed.withColumn("run", F.date_sub("day", F.row_number().over(borrower))).groupBy("borrower_id", "run").agg(
        F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.count(F.lit(1)).alias("n_days"), F.max("exposure").alias("peak_exposure"), F.max("late").alias("worst_delay"),
        F.max_by(F.struct("next_day", "next_exposure"), "day").alias("after"),
    ).join(F.broadcast(panel.agg(F.max("report_date").alias("anchor"))))
    gone = F.col("after.next_day").isNull() | (F.col("after.next_day") > F.date_add("to_date", 1))
    outcome = F.when(F.col("to_date") == F.col("anchor"), "ongoing").when(gone, "stopped_reporting").when(F.col("after.next_exposure") <= limit, "below_limit").otherwise("not_late")
    return runs.select("borrower_id", "from_date", "to_date", "n_days", "peak_exposure", "worst_delay", outcome.alias("outcome"))
