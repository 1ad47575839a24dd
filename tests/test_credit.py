"""Credit reports on small panels built in the test, expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import early_warning, lifecycle, losses, ranking, underwriting
from loanlens.schema import DISBURSEMENT_SCHEMA

D, START = dt.date, dt.date(2025, 1, 1)
SCHEMA = ("loan_id string, report_date date, borrower_id string, country string, loan_start date, loan_duration int, "
          "balance double, repayment double, loan_age int, delayed_days int, bucket string")


def _panel(spark, *loans):
    """Loans given as (loan, borrower, country, term, {age: (balance, repayment)})."""
    rows = []
    for loan, borrower, country, term, days in loans:
        for age, (balance, repayment) in days.items():
            late = None if term is None else max(age - term, 0)
            bucket = None if late is None else "current" if late == 0 else "1-30" if late <= 30 else "31-60" if late <= 60 else "61-90" if late <= 90 else "90+"
            rows.append((loan, START + dt.timedelta(days=age), borrower, country, START, term, balance, repayment, age, late, bucket))
    return spark.createDataFrame(rows, SCHEMA)


def _ledger(spark, *rows):
    return spark.createDataFrame([(i, loan, kind, amount, dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=day)) for i, (loan, kind, amount, day) in enumerate(rows)], DISBURSEMENT_SCHEMA)


LOANS = (
    # In default from age 61 on; the balance of that day is unknown, so that of age 60 counts.
    ("a", "b1", "Estonia", 30, {10: (100.0, 5.0), 60: (80.0, 0.0), 61: (None, 7.0), 62: (60.0, 20.0), 95: (59.5, 0.5)}),
    # In default on its only day, without a balance.
    ("b", "b2", None, 30, {70: (None, None)}),
    ("c", "b3", "Estonia", 60, {5: (50.0, 0.0), 95: (20.0, 30.0)}),
    ("d", "b3", None, None, {95: (10.0, 0.0)}),
)
LEDGER = (("A ", "issue", 120.0, 0), ("a", "issue", 120.0, 0), ("a", "correction", -120.0, 1), ("a", "top_up", 33.0, 11), ("a", "top_up", 9.0, 10), ("c", "top_up", 1.0, 6))


def test_loss_given_default(spark):
    found = losses.loss_given_default(_panel(spark, *LOANS), _ledger(spark, *LEDGER)).collect()
    assert sorted(map(tuple, found)) == [
        ("a", "Estonia", D(2025, 3, 3), 80.0, 20.5, 59.5, 59.5 / 80, 120.0, 59.5 / 120),
        ("b", None, D(2025, 3, 12), 0.0, 0.0, 0.0, None, None, None),
        ("c", "Estonia", D(2025, 4, 6), 20.0, 0.0, 20.0, 1.0, None, None),
    ]


def test_vintage_loss_rates(spark):
    found = losses.vintage_loss_rates(_panel(spark, *LOANS), _ledger(spark, *LEDGER)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [(m, 4, 120.0, 0, 0.0, 0.0) for m in (0, 1)] + [(2, 4, 120.0, 2, 59.5, 59.5 / 120), (3, 4, 120.0, 3, 79.5, 79.5 / 120)]


def test_loan_loss_provisions(spark):
    # Last day: age 95. Only days up to age 5 have a whole horizon of 90 days.
    more = [(f"e{n}", "b4", "Estonia", 60, {1: (10.0, 0.0), 91: (10.0, 0.0), 92: (10.0, 0.0)} if n else {1: (10.0, 0.0), 92: (10.0, 0.0)}) for n in range(3)]
    found = {r.loan_id: r for r in losses.loan_loss_provisions(_panel(spark, *LOANS, *more)).collect()}
    assert set(found) == {"a", "c", "e0", "e1", "e2"}
    # In default itself; the country lost what the four defaulted loans with exposure did not repay.
    lgd = (59.5 + 3 * 10 + 20) / (80 + 3 * 10 + 20)
    assert found["a"].pd == 1 and found["a"].lgd == pytest.approx(lgd) and found["a"].expected_loss == pytest.approx(59.5 * lgd)
    assert all(found[x].pd == 1.0 for x in ("c", "e0", "e1", "e2"))


def test_default_rates_look_one_horizon_ahead(spark):
    loans = [("in", "b", "x", 30, {0: (1.0, 0.0), 61: (1.0, 0.0)}), ("out", "b", "x", 30, {0: (1.0, 0.0), 91: (1.0, 0.0)}), ("no", "b", "x", 30, {1: (1.0, 0.0), 2: (1.0, 0.0)})]
    assert [tuple(r) for r in losses.default_rates(_panel(spark, *loans)).collect()] == [(30, "current", pytest.approx(1 / 3))]


def test_payoff_survival(spark):
    loans = [
        ("paid", "b", "x", 30, {0: (9.0, 0.0), 10: (0.0, 9.0), 20: (5.0, 0.0), 30: (0.0, 5.0)}), ("late entry", "b", "x", 30, {10: (9.0, 0.0), 20: (0.0, 9.0)}),
        ("open", "b", "x", 30, {5: (9.0, 0.0), 25: (9.0, 0.0)}), ("empty", "b", "x", 30, {0: (0.0, 0.0), 40: (0.0, 0.0)}), ("left", "b", "x", 30, {1: (9.0, 0.0), 9: (9.0, 0.0)}),
    ]
    found = lifecycle.payoff_survival(_panel(spark, *loans)).orderBy("loan_age").collect()
    assert [tuple(r) for r in found] == [(30, 10, 2, 1, 0.5), (30, 20, 2, 1, 0.25)]


def test_loan_balance_reconciliation(spark):
    again = ("r", "b", "x", 30, {0: (None, 3.0), 1: (10.0, 2.0), 2: (0.0, 10.0), 3: (None, 1.0), 4: (4.0, 0.0), 5: (None, 8.0)})
    found = lifecycle.loan_balance_reconciliation(_panel(spark, *LOANS, again), _ledger(spark, *LEDGER)).collect()
    day = lambda n: START + dt.timedelta(days=n)
    assert sorted(map(tuple, found)) == [
        # The top-up on the first day is part of the opening balance.
        ("a", day(10), day(95), 100.0, 59.5, 27.5, 33.0, -46.0, False),
        ("c", day(5), day(95), 50.0, 20.0, 30.0, 1.0, -1.0, False),
        ("d", day(95), day(95), 10.0, 10.0, 0.0, 0.0, 0.0, False),
        ("r", day(1), day(4), 10.0, 4.0, 11.0, 0.0, 5.0, True),
    ]


def test_cohort_recovery_curves(spark):
    loans = [("a", "b", "x", 30, {7: (None, 1.0), 8: (100.0, 4.0), 29: (50.0, 45.0)}), ("b", "b", "x", 30, {14: (100.0, None)}), ("never", "b", "x", 30, {0: (0.0, 9.0)})]
    found = lifecycle.cohort_recovery_curves(_panel(spark, *loans)).orderBy("week").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 2, 200.0, 5.0, 0.025), (2, 2, 200.0, 5.0, 0.025), (3, 2, 200.0, 5.0, 0.025), (4, 2, 200.0, 50.0, 0.25)]


def test_exposure_concentration(spark):
    loans = [(f"l{n}", f"b{n // 2}", "x", 30, {0: (float(n // 2), 0.0)}) for n in range(300)] + [("z", "b0", None, 30, {0: (None, 0.0)})]
    found = {r.country: tuple(r)[2:] for r in lifecycle.exposure_concentration(_panel(spark, *loans)).collect()}
    owed = sorted((2 * n for n in range(150)), reverse=True)
    assert found["x"] == pytest.approx((150, sum(owed), *(sum(owed[:n]) / sum(owed) for n in (1, 10, 100)), sum(e * e for e in owed) / sum(owed) ** 2))
    assert found[None] == (1, 0.0, None, None, None, None)


def test_early_warning_reads_days_in_even_parts(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 100)
    parts, fit = [], early_warning.Pipeline.fit
    monkeypatch.setattr(early_warning.Pipeline, "fit", lambda self, data: (parts.extend(data.rdd.glom().map(len).collect()), fit(self, data))[1])
    number = F.col("id").cast("double")
    days = spark.range(2000).coalesce(1).select(*[number.alias(c) for c in early_warning.FEATURES], (F.col("id") > 900).cast("int").alias("label"))
    assert early_warning.fit_early_warning(days) is not None
    assert sum(parts) == 2000 and max(parts) <= 200


def test_early_warning_learns_only_from_the_past(spark):
    """Loans that stop paying early run late; all others are paid off in time."""
    rng, loans = np.random.default_rng(1), []
    for n in range(250):
        start, bad, days, owed = int(rng.integers(0, 170)), rng.random() < 0.4, {}, 100.0
        for age in range(0, 75 if bad else 31, 1):
            paid = 25.0 if age % 7 == 6 and owed > 0 and not (bad and age > 8) else 0.0
            owed -= paid
            days[age] = (owed, paid)
        loans.append((start, (f"l{n}", "b", "x", 30, days)))
    panel = None
    for start in {s for s, _ in loans}:
        part = _panel(spark, *[x for s, x in loans if s == start]).selectExpr("* except (report_date)", f"date_add(report_date, {start}) as report_date")
        panel = part if panel is None else panel.union(part)
    days = early_warning.labelled_days(panel.filter("report_date <= '2025-07-10'").coalesce(4).checkpoint()).checkpoint()
    last = days.first().anchor
    found = early_warning.early_warning_scores(days).collect()
    assert {r.split for r in found} == {"test", "score"} and all(0 <= r.probability <= 1 for r in found)
    assert all((r.label is None) == (r.split == "score") == (r.report_date > last - dt.timedelta(days=30)) for r in found)
    test = [(r.probability, r.label) for r in found if r.split == "test"]
    good, bad = ([p for p, y in test if y == label] for label in (0, 1))
    assert np.mean([[(b > g) + 0.5 * (b == g) for g in good] for b in bad]) > 0.9
    alike = early_warning.early_warning_scores(days.withColumn("label", days["label"] * 0))
    assert alike.count() == len(found) and alike.filter("probability is not null").isEmpty()


@pytest.mark.parametrize("flows,rate", [
    ({0: -100.0, 365: 110.0}, 0.1), ({0: -100.0, 30: 10.0}, 0.1 ** (365 / 30) - 1), ({0: -100.0, 365: 230.0, 730: -132.0}, 0.1), ({0: -100.0}, None), ({0: -50.0, 20: 50.0}, 0.0),
])
def test_yearly_return(flows, rate):
    found = underwriting.yearly_return(np.array([*flows], dtype=float), np.array([*flows.values()]))
    assert found is rate is None or found == pytest.approx(rate, abs=1e-9)


def test_cohort_returns(spark):
    """The open loan earns 10% in its year; the other is not repaid, and what it still owes is lost."""
    loans = [("open", "b", "x", 365, {0: (100.0, 0.0), 182: (None, 50.0), 365: (60.0, 0.0)}), ("lost", "b", None, None, {0: (100.0, 0.0), 10: (90.0, 10.0)}), ("unpaid", "b", "x", 365, {1: (5.0, 0.0)})]
    found = {r.loan_duration: tuple(r)[2:] for r in underwriting.cohort_returns(_panel(spark, *loans), _ledger(spark, ("OPEN", "issue", 100.0, 0), ("lost", "issue", 90.0, 0), ("lost", "top_up", 10.0, 5))).collect()}
    assert found[365][:5] == (1, 100.0, 50.0, 60.0, 10.0) and found[None][:5] == (1, 100.0, 10.0, 0.0, -90.0)
    r = found[365][5]
    assert 50 / (1 + r) ** (182 / 365) + 60 / (1 + r) == pytest.approx(100)


def test_underwriting_learns_which_terms_default(spark):
    """Only loans of up to 36 days default."""
    rng, rows = np.random.default_rng(2), []
    for n in range(1500):
        term, start = int(rng.choice([30, 36, 60, 90])), int(rng.integers(0, 300))
        for age in (0, term + 31 if term <= 36 else term):
            if start + age <= 330:
                rows.append((f"l{n}", START + dt.timedelta(days=start + age), f"b{n % 200}", "x", START + dt.timedelta(days=start), term, 10.0, 0.0, age, max(age - term, 0), ""))
    loans = underwriting.loans_at_issue(spark.createDataFrame(rows, SCHEMA), _ledger(spark, ("l0", "issue", 10.0, 0))).checkpoint()
    settled, recent = underwriting.newest_loans(loans)
    found = underwriting.underwriting_scores(underwriting.fit_underwriting(settled), recent).collect()
    test = [(r.probability, r.label) for r in found if r.split == "test"]
    assert len(test) > 100 and all((p > 0.5) == y for p, y in test) and all(0 <= r.probability <= 1 and (r.label is None) == (r.split == "score") for r in found)
    assert underwriting.fit_underwriting(settled.filter("label = 1")) is None


def test_loans_at_issue_know_nothing_later(spark):
    loans = [("old", "b", "x", 30, {0: (50.0, 0.0), 70: (40.0, 0.0)}), ("new", "b", "x", 30, {0: (20.0, 0.0)})]
    panel = _panel(spark, *loans).withColumns({c: F.when(F.col("loan_id") == "new", F.date_add(c, 72)).otherwise(F.col(c)) for c in ("loan_start", "report_date")})
    found = {r.loan_id: r for r in underwriting.loans_at_issue(panel, _ledger(spark, ("new", "issue", 25.0, 72), ("new", "correction", -5.0, 73))).collect()}
    new, old = found["new"], found["old"]
    assert (new.amount, new.open_loans, new.open_balance, new.worst_delay, new.earlier_defaults, new.label) == (25.0, 1, 40.0, 40, 1, None)
    assert (old.amount, old.open_loans, old.earlier_defaults, old.label) == (0.0, 0, 0, 1)
