"""Hand-worked cases: small tables built in the test, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.functions import elapsed_days, parse_date_text, round_half_away, shift_months, year_week_label
from loanlens.operators import balances, cleaning, experiments, monitoring, quality, recovery, risk
from loanlens.schema import RAW_SCHEMA

D = dt.date


def raw_rows(spark, rows):
    """Rows given as (borrower, loan, issued, report, balance, repaid[, country, duration])."""
    full = []
    for r in rows:
        b, l, issued, report, bal, rep = r[:6]
        country = r[6] if len(r) > 6 else "Estonia"
        duration = r[7] if len(r) > 7 else 30
        full.append((b, l, country, issued, report, duration, bal, rep, None, dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(full, RAW_SCHEMA)


def test_date_parsing_and_age(spark):
    df = spark.createDataFrame(
        [("2025-03-01",), ("2025-03-01 13:00:00",), ("2025-13-45",), ("2025/03/01",), ("",), ("not-a-date",),
         ("2025-02-30",), ("2025-3-1",), ("2025-03-01 25:00:00",)],
        "t string",
    )
    got = df.select(parse_date_text("t").alias("d"), elapsed_days("t", F.lit(D(2025, 3, 2))).alias("age")).collect()
    assert [r.d for r in got] == [D(2025, 3, 1), D(2025, 3, 1)] + [None] * 7
    assert got[0].age == 1 and got[1].age == 0


def test_shift_months_overflows_and_week_numbers(spark):
    df = spark.createDataFrame([(D(2025, 5, 31),), (D(2025, 3, 31),), (D(2025, 1, 5),), (D(2025, 1, 6),)], "d date")
    got = df.select(shift_months("d", -3).alias("s"), year_week_label("d").alias("w")).collect()
    assert got[0].s == D(2025, 3, 3) and got[1].s == D(2024, 12, 31)
    # 2025-01-06 is the first Monday of 2025: earlier days are week 00.
    assert [r.w for r in got[2:]] == ["2025-00", "2025-01"]


def test_round_half_away(spark):
    df = spark.createDataFrame([(0.125,), (-2.5,), (2.5,), (-0.0001,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got == [0.0, -3.0, 3.0, 0.0]
    # 0.125 is exact in binary, so it is a true half and rounds away from zero.
    assert df.select(round_half_away("x", 2)).first()[0] == 0.13


def test_risk_monitor_case(spark):
    rows = [
        ("b1", "l1", "2025-01-01", "2025-03-01", 2400.0, 0.0),
        ("b1", "l1", "2025-01-01", "2025-03-03", 2500.0, 100.0),
        ("b1", "l2", "2025-02-01", "2025-03-03", 4000.0, 0.0),
        ("b1", "l1", "2025-01-01", "2025-05-31", 3000.0, 90.0),
        ("b2", "l3", "2025-05-21", "2025-05-31", 5000.0, 0.0),
        ("b3", "l4", "2025-01-01", "2025-05-31", 2000.0, 0.0),
        ("b4", "l5", "2025-01-01", "2025-02-01", 2100.0, 50.0),
    ]
    base = cleaning.clean_snapshots(raw_rows(spark, rows))
    got = [tuple(r) for r in monitoring.risk_monitor(base).collect()]
    assert got == [
        ("b1", 3000.0, 2500.0, D(2025, 3, 3), 150, D(2025, 5, 31), 90.0, 100.0, 10.0, 1, 1),
        ("b1", 3000.0, 4000.0, D(2025, 3, 3), 150, D(2025, 5, 31), 90.0, 100.0, 10.0, 1, 0),
        ("b4", 2100.0, None, None, 31, D(2025, 2, 1), 50.0, None, 0.0, 0, 0),
    ]


def test_weekly_balance_case(spark):
    rows = [
        ("b1", "l1", "2025-01-01", "2025-06-08", 100.0, 0.0),
        ("b1", "l1", "2025-01-01", "2025-06-15", 120.0, 0.0),
        ("b1", "l2", "2025-01-01", "2025-06-08", 50.0, 0.0),
        ("b1", "l2", "2025-01-01", "2025-06-11", 40.0, 0.0),
    ]
    base = cleaning.clean_snapshots(raw_rows(spark, rows))
    got = [tuple(r) for r in balances.weekly_balance_evolution(base).collect()]
    assert got == [
        ("b1", "2025-22", D(2025, 6, 8), 150.0, None, None),
        ("b1", "2025-23", D(2025, 6, 11), 40.0, -110.0, -73.33),
        ("b1", "2025-23", D(2025, 6, 15), 120.0, 80.0, 200.0),
    ]


def test_recovery_case_and_gaps(spark):
    rows = [
        ("b1", "l1", "2025-06-01", "2025-06-01", None, 0.0),
        ("b1", "l1", "2025-06-01", "2025-06-02", 1000.0, 50.0),
        ("b1", "l1", "2025-06-01", "2025-06-04", 800.0, 20.0),
        ("b1", "l1", "2025-06-01", "2025-06-05", -5.0, 10.0),
    ]
    raw = raw_rows(spark, rows)
    daily = recovery.portfolio_recovery(cleaning.clean_snapshots(raw)).collect()
    assert [(r.recovery_rate, r.recovery_rate_3week_ma, r.window_size) for r in daily] == [
        (0.0, 0.0, 1), (5.0, 2.5, 2), (2.5, 2.5, 3), (0.0, 1.875, 4)
    ]
    per_loan = recovery.loan_recovery(cleaning.lenient_clean_snapshots(raw)).collect()
    assert [(r.cumulative_repayments, r.cumulative_days_due, r.recovery_worsened_flag) for r in per_loan] == [
        (0.0, 0, 0), (50.0, 1, 0), (70.0, 4, 1), (80.0, 8, 1)
    ]
    gaps = [tuple(r) for r in quality.report_gaps(raw).collect()]
    assert gaps == [("l1", D(2025, 6, 4), 2)]


def test_loan_recovery_moves_each_row_twice_before_sorting(spark):
    rows = [("b1", loan, "2025-06-01", day, 100.0, paid) for day, loan, paid in
            [("", "k1", None), ("2025-06-02", "l2", 5.0), ("2025-06-02", "k1", 1.0), ("2025-06-02", "k1", 1.0), ("2025-06-03", "l2", 2.0)]]
    found = recovery.loan_recovery(cleaning.lenient_clean_snapshots(raw_rows(spark, rows)))
    got = {(r.loan_id, r.report_date, r.cumulative_repayments) for r in found.collect()}
    assert got >= {("k1", D(2025, 6, 2), 1.0), ("k1", D(2025, 6, 2), 2.0), ("l2", D(2025, 6, 2), 7.0), ("l2", D(2025, 6, 3), 9.0)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # One order for the rows of a loan, one within a cell, and one for the totals before each cell.
    assert plan.count("Window [") == 3 and plan.count("Join") == 1


def test_ab_split_case(spark):
    rows = [
        ("b1", "l1", "2025-01-01", "2025-01-02", 500.0, 0.0, "Estonia"),
        ("b2", "l2", "2025-01-01", "2025-01-02", 300.0, 0.0, "Estonia"),
        ("b3", "l3", "2025-01-01", "2025-01-02", 100.0, 0.0, "Estonia"),
        ("b4", "l4", "2025-01-01", "2025-01-02", 400.0, 0.0, "Netherlands"),
        ("b5", "l5", "2025-01-01", "2025-01-02", None, 0.0, "Netherlands"),
    ]
    split = experiments.ab_split(raw_rows(spark, rows))
    arms = {r.loan_id: (r.arm, r.balance) for r in split.collect()}
    assert arms == {"l1": ("A", 500.0), "l2": ("B", 300.0), "l3": ("A", 100.0), "l4": ("A", 400.0), "l5": ("B", 0.0)}
    gap = experiments.ab_debt_gap(split).first()[0]
    assert gap == pytest.approx(abs(1000 - 300) / 650 * 100)


def test_threshold_case(spark):
    # Term 36: ages 30, 46, 47, 66, 67 give delays 0, 10, 11, 30, 31.
    rows = [("b", f"l{a}", "2025-01-01", str(D(2025, 1, 1) + dt.timedelta(days=a)), 2000.0, 0.0, "Estonia", 36)
            for a in (30, 46, 47, 66, 67)]
    rows.append(("b", "x", "2025-01-01", "2025-03-01", 2000.01, 0.0, "Estonia", 37))
    rows.append(("b", "y", "2025-01-01", "2025-03-01", None, 0.0, "Estonia", None))
    flags = {r.loan_id: r for r in risk.loan_delay_flags(raw_rows(spark, rows)).collect()}
    assert [flags[f"l{a}"].delayed_days for a in (30, 46, 47, 66, 67)] == [0, 10, 11, 30, 31]
    assert [flags[f"l{a}"].delay_risk for a in (46, 47)] == [False, True]
    assert [flags[f"l{a}"].in_default for a in (66, 67)] == [0, 1]
    assert flags["l30"].short_loan and not flags["x"].short_loan and not flags["y"].short_loan
    assert not flags["l30"].high_balance and flags["x"].high_balance and not flags["y"].high_balance
    assert flags["y"].delayed_days is None and flags["y"].in_default == 0
