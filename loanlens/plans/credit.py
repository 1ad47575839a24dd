"""Credit jobs over the loan day panel: losses, provisions, payoff, reconciliation and concentration."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import early_warning, experiments, lifecycle, losses, panel, underwriting
from loanlens.plans import sqlparts as S
from loanlens.plans.risk import LOAN_DAY_PANEL_SQL
from loanlens.session import new_table, table_path, unique_name
from loanlens.sources.tables import read_disbursements, read_snapshots


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.loan_day_panel(read_snapshots(spark, tables_dir))


def _written_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel written once, for jobs that read it several times."""
    return new_table(_panel(spark, tables_dir), "loan_day_panel")


def loss_given_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.loss_given_default(_panel(spark, tables_dir), read_disbursements(spark, tables_dir))


def vintage_loss_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.vintage_loss_rates(_written_panel(spark, tables_dir), read_disbursements(spark, tables_dir))


def loan_loss_provisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return losses.loan_loss_provisions(_written_panel(spark, tables_dir))


def payoff_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.payoff_survival(_panel(spark, tables_dir))


def loan_balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.loan_balance_reconciliation(_written_panel(spark, tables_dir), read_disbursements(spark, tables_dir))


def cohort_recovery_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.cohort_recovery_curves(_panel(spark, tables_dir))


def exposure_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.exposure_concentration(_written_panel(spark, tables_dir))


def expected_repayments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.expected_repayments(_written_panel(spark, tables_dir))


def borrower_debt_at_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.borrower_debt_at_issue(_written_panel(spark, tables_dir))


def reporting_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.reporting_revisions(read_snapshots(spark, tables_dir))


def loan_book_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.loan_book_rollforward(_written_panel(spark, tables_dir), read_disbursements(spark, tables_dir))


def watchlist_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.watchlist_periods(_written_panel(spark, tables_dir))


def ab_test_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the arms as they were dealt on the start day, and reads the experiment out."""
    rows = _written_panel(spark, tables_dir)
    return experiments.ab_test_readout(rows, new_table(experiments.borrower_arms(rows), "borrower_arms"))


def cohort_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return underwriting.cohort_returns(_written_panel(spark, tables_dir), read_disbursements(spark, tables_dir))


def underwriting_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits and saves the model, and scores the loans of the last 120 days with the saved one."""
    loans = new_table(underwriting.loans_at_issue(_written_panel(spark, tables_dir), read_disbursements(spark, tables_dir)), "loans_at_issue")
    settled, recent = underwriting.newest_loans(loans)
    model = underwriting.fit_underwriting(settled)
    if model is not None:
        path = f"{table_path(spark, 'underwriting_model')}/{unique_name('run')}"
        model.save(path)
        model = PipelineModel.load(path)
    return underwriting.underwriting_scores(model, recent)


def early_warning_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the labelled days once, as training reads them many times."""
    days = new_table(early_warning.labelled_days(_panel(spark, tables_dir)), "early_warning_days")
    return early_warning.early_warning_scores(days)


# Reference SQL (DuckDB) restating each job; tests compare the jobs with these.

_P = f"p AS ({LOAN_DAY_PANEL_SQL})"

_ISSUED = """
issued AS (SELECT lower(trim(loan_id, ' ')) AS loan_id, CAST(sum(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS issued_amount
           FROM loan_disbursements WHERE kind IN ('issue', 'correction') GROUP BY 1)"""

_DEFAULTED = """
dd AS (SELECT loan_id, min(report_date) AS default_date FROM p WHERE delayed_days > 30 GROUP BY loan_id),
ead AS (SELECT dd.loan_id, arg_max(balance, report_date) AS e FROM dd JOIN p USING (loan_id)
        WHERE report_date <= default_date AND balance IS NOT NULL GROUP BY dd.loan_id),
rec AS (SELECT dd.loan_id, CAST(sum(CAST(repayment AS DECIMAL(28,6))) AS DOUBLE) AS r FROM dd JOIN p USING (loan_id)
        WHERE report_date > default_date GROUP BY dd.loan_id),
lost AS (SELECT dd.loan_id, (SELECT max(country) FROM p WHERE p.loan_id = dd.loan_id) AS country,
                (SELECT min(loan_start) FROM p WHERE p.loan_id = dd.loan_id) AS loan_start, default_date,
                coalesce(e, 0.0) AS exposure_at_default, coalesce(r, 0.0) AS recovered,
                round(greatest(coalesce(e, 0.0) - coalesce(r, 0.0), 0.0), 2) AS loss
         FROM dd LEFT JOIN ead USING (loan_id) LEFT JOIN rec USING (loan_id))"""

LOSS_GIVEN_DEFAULT_SQL = f"""
WITH {_P}, {_ISSUED}, {_DEFAULTED}
SELECT loan_id, country, default_date, exposure_at_default, recovered, loss,
       CASE WHEN exposure_at_default > 0 THEN loss / exposure_at_default END AS lgd, issued_amount,
       CASE WHEN issued_amount > 0 THEN loss / issued_amount END AS loss_of_issued
FROM lost LEFT JOIN issued USING (loan_id)
"""

VINTAGE_LOSS_RATES_SQL = f"""
WITH {_P}, {_ISSUED}, {_DEFAULTED},
c AS (SELECT CAST(date_trunc('month', loan_start) AS DATE) AS issue_month, count(*) AS n_loans, max(age // 30) AS last,
             CAST(sum(CAST(coalesce(issued_amount, 0) AS DECIMAL(28,6))) AS DOUBLE) AS issued_amount
      FROM (SELECT loan_id, min(loan_start) AS loan_start, max(loan_age) AS age FROM p GROUP BY loan_id) LEFT JOIN issued USING (loan_id) GROUP BY 1),
g AS (SELECT c.*, CAST(unnest(range(CAST(last + 1 AS BIGINT))) AS INTEGER) AS month FROM c),
r AS (SELECT g.issue_month, g.month, g.n_loans, g.issued_amount, count(lost.loan_id) AS n_defaulted,
             coalesce(CAST(sum(CAST(loss AS DECIMAL(28,2))) AS DOUBLE), 0.0) AS loss
      FROM g LEFT JOIN lost ON date_trunc('month', loan_start) = g.issue_month AND (default_date - loan_start) // 30 <= g.month GROUP BY ALL)
SELECT *, CASE WHEN issued_amount > 0 THEN loss / issued_amount END AS loss_rate FROM r
"""

LOAN_LOSS_PROVISIONS_SQL = f"""
WITH {_P}, {_DEFAULTED},
a AS (SELECT max(report_date) AS anchor FROM p),
late AS (SELECT loan_id, report_date FROM p WHERE delayed_days > 30),
rates AS (SELECT loan_duration, bucket, avg(CASE WHEN EXISTS (
            SELECT 1 FROM late WHERE late.loan_id = p.loan_id AND late.report_date BETWEEN p.report_date + 1 AND p.report_date + 90) THEN 1.0 ELSE 0.0 END) AS rate
          FROM p, a WHERE report_date <= anchor - 90 GROUP BY loan_duration, bucket),
severity AS (SELECT country, CASE WHEN sum(exposure_at_default) > 0 THEN sum(loss) / sum(exposure_at_default) END AS lgd FROM lost GROUP BY country),
ends AS (SELECT loan_id, max(report_date) AS report_date FROM p GROUP BY loan_id),
bal AS (SELECT loan_id, arg_max(balance, report_date) AS b FROM p WHERE balance IS NOT NULL GROUP BY loan_id),
o AS (SELECT p.loan_id, report_date, p.country, p.bucket, coalesce(b, 0.0) AS exposure,
             CASE WHEN delayed_days > 30 THEN 1.0 ELSE rate END AS pd, lgd
      FROM ends JOIN p USING (loan_id, report_date) CROSS JOIN a LEFT JOIN bal USING (loan_id)
      LEFT JOIN rates ON rates.loan_duration = p.loan_duration AND rates.bucket = p.bucket
      LEFT JOIN severity ON severity.country IS NOT DISTINCT FROM p.country
      WHERE report_date >= anchor - 6 AND p.bucket IS NOT NULL)
SELECT *, exposure * pd * lgd AS expected_loss FROM o
"""

PAYOFF_SURVIVAL_SQL = f"""
WITH {_P}, k AS (SELECT * FROM p WHERE balance IS NOT NULL AND loan_duration IS NOT NULL),
l AS (SELECT loan_id, loan_duration, min(loan_age) AS entry, min(loan_age) FILTER (balance = 0) AS paid, max(loan_age) AS last FROM k GROUP BY ALL),
w AS (SELECT *, coalesce(paid, last) AS leaves FROM l WHERE paid IS NULL OR paid > entry),
e AS (SELECT loan_duration, paid AS loan_age, count(*) AS n_paid_off FROM w WHERE paid IS NOT NULL GROUP BY ALL),
r AS (SELECT e.loan_duration, e.loan_age, count(*) AS n_at_risk, n_paid_off
      FROM e JOIN w ON w.loan_duration = e.loan_duration AND entry < e.loan_age AND e.loan_age <= leaves GROUP BY ALL)
SELECT *, product(1 - n_paid_off / n_at_risk) OVER (PARTITION BY loan_duration ORDER BY loan_age) AS unpaid_share FROM r
"""

LOAN_BALANCE_RECONCILIATION_SQL = f"""
WITH {_P},
l AS (SELECT loan_id, min(report_date) AS first_report, max(report_date) AS last_report, arg_min(balance, report_date) AS opening_balance,
             arg_max(balance, report_date) AS closing_balance, coalesce(max(report_date) FILTER (balance > 0) > min(report_date) FILTER (balance = 0), false) AS reopened
      FROM p WHERE balance IS NOT NULL GROUP BY loan_id),
r AS (SELECT loan_id, sum(CAST(repayment AS DECIMAL(28,6))) AS s FROM p JOIN l USING (loan_id)
      WHERE report_date > first_report AND report_date <= last_report GROUP BY loan_id),
t AS (SELECT l.loan_id, sum(CAST(amount AS DECIMAL(28,6))) AS s FROM loan_disbursements d JOIN l ON l.loan_id = lower(trim(d.loan_id, ' '))
      WHERE kind = 'top_up' AND CAST(paid_out_at AS DATE) > first_report AND CAST(paid_out_at AS DATE) <= last_report GROUP BY l.loan_id),
j AS (SELECT l.*, CAST(coalesce(r.s, 0) AS DOUBLE) AS repaid, CAST(coalesce(t.s, 0) AS DOUBLE) AS topped_up FROM l LEFT JOIN r USING (loan_id) LEFT JOIN t USING (loan_id))
SELECT loan_id, first_report, last_report, opening_balance, closing_balance, repaid, topped_up,
       round(closing_balance - opening_balance - topped_up + repaid, 2) AS unexplained, reopened FROM j
"""

COHORT_RECOVERY_CURVES_SQL = f"""
WITH {_P},
f AS (SELECT loan_id, arg_min(balance, report_date) AS b FROM p WHERE balance > 0 GROUP BY loan_id),
k AS (SELECT *, CAST(date_trunc('month', loan_start) AS DATE) AS issue_month, loan_age // 7 AS w FROM p JOIN f USING (loan_id)),
c AS (SELECT issue_month, count(*) AS n_loans, CAST(sum(CAST(b AS DECIMAL(28,6))) AS DOUBLE) AS first_balance
      FROM (SELECT DISTINCT issue_month, loan_id, b FROM k) GROUP BY issue_month),
g AS (SELECT issue_month, CAST(unnest(range(CAST(min(w) AS BIGINT), CAST(max(w) + 1 AS BIGINT))) AS INTEGER) AS week FROM k GROUP BY issue_month),
r AS (SELECT g.issue_month, g.week, coalesce(CAST(sum(CAST(repayment AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS repaid
      FROM g LEFT JOIN k ON k.issue_month = g.issue_month AND k.w <= g.week GROUP BY ALL)
SELECT issue_month, week, n_loans, first_balance, repaid, repaid / first_balance AS repaid_share FROM r JOIN c USING (issue_month)
"""

EXPOSURE_CONCENTRATION_SQL = f"""
WITH {_P},
b AS (SELECT report_date, country, borrower_id, CAST(sum(CAST(coalesce(balance, 0) AS DECIMAL(28,6))) AS DOUBLE) AS e FROM p GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY report_date, country ORDER BY e DESC) AS n FROM b),
t AS (SELECT report_date, country, count(*) AS n_borrowers, CAST(sum(CAST(e AS DECIMAL(28,6))) AS DOUBLE) AS exposure, sum(e) FILTER (n = 1) AS a,
             sum(e) FILTER (n <= 10) AS b, sum(e) FILTER (n <= 100) AS c, sum(e * e) AS q FROM k GROUP BY ALL)
SELECT report_date, country, n_borrowers, exposure, CASE WHEN exposure > 0 THEN a / exposure END AS top1_share,
       CASE WHEN exposure > 0 THEN b / exposure END AS top10_share, CASE WHEN exposure > 0 THEN c / exposure END AS top100_share,
       CASE WHEN exposure > 0 THEN q / exposure / exposure END AS herfindahl FROM t
"""

EXPECTED_REPAYMENTS_SQL = f"""
WITH {_P}, a AS (SELECT max(report_date) AS anchor FROM p), w AS (SELECT CAST(unnest(range(1, 9)) AS INTEGER) AS week_ahead),
past AS (SELECT loan_id, loan_duration, loan_age // 7 AS age_week, report_date, balance FROM p, a WHERE balance > 0 AND report_date <= anchor - 56),
paid AS (SELECT past.loan_duration, age_week, week_ahead, sum(repayment) AS paid FROM past CROSS JOIN w
         JOIN p ON p.loan_id = past.loan_id AND p.report_date BETWEEN past.report_date + 7 * week_ahead - 6 AND past.report_date + 7 * week_ahead GROUP BY ALL),
owed AS (SELECT loan_duration, age_week, sum(balance) AS owed FROM past GROUP BY ALL),
l AS (SELECT loan_id, arg_max(loan_duration, report_date) AS loan_duration, arg_max(loan_age // 7, report_date) AS age_week, max(report_date) AS last,
             arg_max(balance, report_date) FILTER (balance IS NOT NULL) AS balance FROM p GROUP BY loan_id)
SELECT loan_id, week_ahead, balance, balance * CASE WHEN owed IS NOT NULL THEN coalesce(paid, 0) / owed END AS expected_repayment
FROM l CROSS JOIN a CROSS JOIN w LEFT JOIN owed USING (loan_duration, age_week) LEFT JOIN paid USING (loan_duration, age_week, week_ahead)
WHERE last >= anchor - 6 AND balance > 0
"""

BORROWER_DEBT_AT_ISSUE_SQL = f"""
WITH {_P},
n AS (SELECT loan_id, borrower_id, loan_start, coalesce(max(delayed_days) > 30, false) AS defaulted FROM p
      WHERE loan_start > (SELECT min(report_date) FROM p) GROUP BY ALL),
o AS (SELECT n.loan_id, p.loan_id AS other, max(report_date) AS newest, arg_max(balance, report_date) FILTER (balance IS NOT NULL) AS owed,
             arg_max(coalesce(delayed_days, -1), report_date) AS late
      FROM n JOIN p ON p.borrower_id = n.borrower_id AND p.loan_id <> n.loan_id AND report_date < n.loan_start GROUP BY ALL),
s AS (SELECT loan_id, count(*) AS open_loans, CAST(sum(CAST(owed AS DECIMAL(28,6))) AS DOUBLE) AS open_balance, nullif(max(late), -1) AS worst_delay
      FROM o JOIN n USING (loan_id) WHERE newest >= loan_start - 6 AND owed > 0 GROUP BY loan_id)
SELECT loan_id, borrower_id, loan_start, coalesce(open_loans, 0), coalesce(open_balance, 0.0), worst_delay, defaulted FROM n LEFT JOIN s USING (loan_id)
"""

REPORTING_REVISIONS_SQL = f"""
WITH r AS (
  SELECT lower(trim(loan_id, ' ')) AS loan_id, {S.parse_date('report_date_local')} AS report_date, received_at, outstanding_balance AS b, repaid_amount_day AS p
  FROM loan_snapshots WHERE {S.filled('loan_id')} AND {S.filled('borrower_id')} AND {S.parse_date('report_date_local')} >= {S.parse_date('loan_issued_at')}),
g AS (SELECT report_date, CAST(unnest([1, 3, 7, 14, 30, 60]) AS INTEGER) AS lag_days FROM (SELECT DISTINCT report_date FROM r)),
k AS (SELECT g.report_date, lag_days, loan_id, arg_max(b, (received_at, b)) FILTER (b >= 0) AS b, arg_max(p, (received_at, p)) FILTER (p >= 0) AS p
      FROM g JOIN r ON r.report_date = g.report_date AND CAST(received_at AS DATE) <= g.report_date + lag_days GROUP BY ALL),
f AS (SELECT report_date, coalesce({S.exact_sum('b')}, 0.0) AS final_balance
      FROM (SELECT report_date, loan_id, arg_max(b, (received_at, b)) FILTER (b >= 0) AS b FROM r GROUP BY ALL) GROUP BY report_date),
t AS (SELECT g.report_date, lag_days, count(loan_id) AS n_loans, coalesce({S.exact_sum('b')}, 0.0) AS balance, coalesce({S.exact_sum('p')}, 0.0) AS repayment
      FROM g LEFT JOIN k USING (report_date, lag_days) GROUP BY ALL)
SELECT report_date, lag_days, n_loans, balance, repayment, final_balance, CASE WHEN final_balance > 0 THEN balance / final_balance END AS balance_share
FROM t JOIN f USING (report_date) WHERE report_date + lag_days <= (SELECT CAST(max(received_at) AS DATE) FROM loan_snapshots)
"""

AB_TEST_READOUT_SQL = f"""
WITH {_P}, s AS (SELECT max(report_date) - 28 AS start FROM p),
u AS (SELECT borrower_id, max(country) AS country, round({S.exact_sum('balance')}, 2) AS owed FROM p, s WHERE report_date = start GROUP BY borrower_id),
arms AS (SELECT borrower_id, CASE WHEN row_number() OVER (PARTITION BY country ORDER BY owed DESC, borrower_id) % 2 = 1 THEN 'A' ELSE 'B' END AS arm
         FROM u WHERE owed > 0 AND country IS NOT NULL),
x AS (SELECT arm, coalesce({S.exact_sum('repayment')}, 0.0) AS repaid, coalesce(CAST(bool_or(balance > 0 AND delayed_days > 10) AS INTEGER), 0) AS late
      FROM arms CROSS JOIN s LEFT JOIN p ON p.borrower_id = arms.borrower_id AND report_date > start GROUP BY arms.borrower_id, arm),
o AS (SELECT 'repaid' AS outcome, arm, repaid AS v FROM x UNION ALL SELECT 'late', arm, late FROM x),
g AS (SELECT outcome, count(*) FILTER (arm = 'A') AS n_a, count(*) FILTER (arm = 'B') AS n_b, avg(v) FILTER (arm = 'A') AS mean_a, avg(v) FILTER (arm = 'B') AS mean_b,
             1.96 * sqrt(var_samp(v) FILTER (arm = 'A') / count(*) FILTER (arm = 'A') + var_samp(v) FILTER (arm = 'B') / count(*) FILTER (arm = 'B')) AS e
      FROM o GROUP BY outcome)
SELECT outcome, n_a, n_b, mean_a, mean_b, mean_b - mean_a AS difference, mean_b - mean_a - e AS lower, mean_b - mean_a + e AS upper FROM g
"""

LOAN_BOOK_ROLLFORWARD_SQL = f"""
WITH {_P}, a AS (SELECT max(report_date) AS anchor FROM p),
g AS (SELECT country, CAST(unnest(range(date_trunc('month', min(report_date)), (SELECT anchor + 1 FROM a), INTERVAL 1 MONTH)) AS DATE) AS month FROM p GROUP BY country),
m AS (SELECT *, least(last_day(month), anchor) AS close FROM g, a),
l AS (SELECT loan_id, max(country) AS country, min(report_date) AS f, max(report_date) AS l, coalesce(arg_min(balance, report_date) FILTER (balance IS NOT NULL), 0) AS b0,
             coalesce(arg_max(balance, report_date) FILTER (balance IS NOT NULL), 0) AS b1 FROM p GROUP BY loan_id),
c AS (SELECT m.country, month, loan_id, coalesce((SELECT arg_max(balance, report_date) FROM p WHERE p.loan_id = l.loan_id AND report_date <= close AND balance IS NOT NULL), 0) AS b
      FROM m JOIN l ON l.country IS NOT DISTINCT FROM m.country AND f <= close AND close <= l),
t AS (SELECT l.country, CAST(paid_out_at AS DATE) AS d, amount FROM loan_disbursements x JOIN l ON l.loan_id = lower(trim(x.loan_id, ' '))
      WHERE kind = 'top_up' AND CAST(paid_out_at AS DATE) > f AND CAST(paid_out_at AS DATE) <= l),
r AS (SELECT p.country, report_date AS d, repayment FROM p JOIN l USING (loan_id) WHERE report_date > f),
v AS (SELECT country, month,
  coalesce((SELECT {S.exact_sum('b')} FROM c WHERE c.country IS NOT DISTINCT FROM m.country AND c.month = m.month), 0.0) AS closing,
  coalesce((SELECT {S.exact_sum('b0')} FROM l WHERE l.country IS NOT DISTINCT FROM m.country AND date_trunc('month', f) = m.month), 0.0) AS entered,
  coalesce((SELECT {S.exact_sum('b1')} FROM l WHERE l.country IS NOT DISTINCT FROM m.country AND date_trunc('month', l.l) = m.month AND l.l < m.close), 0.0) AS left_book,
  coalesce((SELECT {S.exact_sum('repayment')} FROM r WHERE r.country IS NOT DISTINCT FROM m.country AND date_trunc('month', d) = m.month), 0.0) AS repaid,
  coalesce((SELECT {S.exact_sum('amount')} FROM t WHERE t.country IS NOT DISTINCT FROM m.country AND date_trunc('month', d) = m.month), 0.0) AS topped_up FROM m),
o AS (SELECT *, coalesce(lag(closing) OVER (PARTITION BY country ORDER BY month), 0.0) AS opening FROM v)
SELECT country, month, opening, entered, topped_up, repaid, left_book, round(closing - opening - entered - topped_up + repaid + left_book, 2) AS other, closing FROM o
"""

WATCHLIST_PERIODS_SQL = f"""
WITH {_P}, l AS (SELECT loan_id, borrower_id, min(report_date) AS f, max(report_date) AS l FROM p GROUP BY ALL),
c AS (SELECT loan_id, borrower_id, CAST(unnest(range(f, l + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM l),
d AS (SELECT c.*, coalesce(b.balance, 0.0) AS owed, n.delayed_days AS late
      FROM c ASOF JOIN p n ON n.loan_id = c.loan_id AND n.report_date <= c.day
      ASOF LEFT JOIN (SELECT * FROM p WHERE balance IS NOT NULL) b ON b.loan_id = c.loan_id AND b.report_date <= c.day),
s AS (SELECT borrower_id, day, round({S.exact_sum('owed')}, 2) AS exposure, max(late) FILTER (owed > 0) AS late FROM d GROUP BY ALL),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY borrower_id ORDER BY day) AS INTEGER) AS run FROM s WHERE exposure > 2000 AND late > 10),
r AS (SELECT borrower_id, min(day) AS from_date, max(day) AS to_date, count(*) AS n_days, max(exposure) AS peak_exposure, max(late) AS worst_delay FROM i GROUP BY borrower_id, run)
SELECT r.*, CASE WHEN to_date = (SELECT max(report_date) FROM p) THEN 'ongoing' WHEN s.day IS NULL THEN 'stopped_reporting'
                 WHEN s.exposure <= 2000 THEN 'below_limit' ELSE 'not_late' END AS outcome
FROM r LEFT JOIN s ON s.borrower_id = r.borrower_id AND s.day = to_date + 1
"""
