"""Rule-based risk jobs and portfolio dashboards over the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import cleaning, panel, portfolio, risk
from loanlens.plans import sqlparts as S
from loanlens.session import new_table
from loanlens.sources.tables import read_snapshots


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.loan_delay_flags(read_snapshots(spark, tables_dir))


def loan_delay_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flags(spark, tables_dir)


def delay_rate_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.delay_rate_by_balance(_flags(spark, tables_dir))


def on_time_rate_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.on_time_rate_by_duration(_flags(spark, tables_dir))


def country_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.country_risk(_flags(spark, tables_dir))


def risky_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risky_customers(_flags(spark, tables_dir))


def borrower_modal_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.borrower_modal_country(read_snapshots(spark, tables_dir))


def default_class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.default_class_shares(_flags(spark, tables_dir))


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.loan_day_panel(read_snapshots(spark, tables_dir))


def loan_day_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corrected daily panel, one row per loan and report day, and returns it."""
    return new_table(_panel(spark, tables_dir), "loan_day_panel")


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.delinquency_roll_rates(_panel(spark, tables_dir))


def vintage_delay_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel.vintage_delay_curves(_panel(spark, tables_dir))


def _base_with_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_snapshots(read_snapshots(spark, tables_dir), carry=("country", "days_past_due"))


def portfolio_exposure_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.portfolio_exposure_by_country(_base_with_country(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.approx_balance_quantiles(_base_with_country(spark, tables_dir))


def approx_daily_distinct_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.approx_daily_distinct_borrowers(_base_with_country(spark, tables_dir))


# Reference SQL (DuckDB) restating each job; tests compare the jobs with these.

LOAN_DELAY_FLAGS_SQL = S.delay_flags_sql()

_FLAGS = f"flags AS ({LOAN_DELAY_FLAGS_SQL})"

DELAY_RATE_BY_BALANCE_SQL = f"""
WITH {_FLAGS}
SELECT high_balance, count(*) AS n_rows, avg(CAST(delay_risk AS INTEGER)) AS delay_risk,
       avg(CAST(delay_risk AS INTEGER)) * 100.0 AS delay_percentage
FROM flags GROUP BY high_balance
"""

ON_TIME_RATE_BY_DURATION_SQL = f"""
WITH {_FLAGS}
SELECT short_loan, count(*) AS n_rows, avg(CAST(delay_risk AS INTEGER)) AS delay_risk,
       (1.0 - avg(CAST(delay_risk AS INTEGER))) * 100.0 AS on_time_percentage
FROM flags GROUP BY short_loan
"""

COUNTRY_RISK_SQL = f"""
WITH {_FLAGS}
SELECT country, avg(CAST(delay_risk AS INTEGER)) AS delay_risk,
       coalesce({S.exact_sum('outstanding_balance')}, 0.0) AS outstanding_balance,
       avg(CAST(delay_risk AS INTEGER)) * 100.0 AS delay_percentage
FROM flags WHERE country IS NOT NULL GROUP BY country
ORDER BY delay_percentage DESC, outstanding_balance DESC
"""

_MODE = """
SELECT {key}, {col}, n AS {count_name}, n_values FROM (
  SELECT {key}, {col}, n, count(*) OVER (PARTITION BY {key}) AS n_values,
         row_number() OVER (PARTITION BY {key} ORDER BY n DESC, {col}) AS rn
  FROM (SELECT {key}, {col}, count(*) AS n FROM {src} WHERE {col} IS NOT NULL GROUP BY {key}, {col}))
WHERE rn = 1
"""

RISKY_CUSTOMERS_SQL = f"""
WITH {_FLAGS}, risky AS (SELECT * FROM flags WHERE risky_loan AND borrower_id IS NOT NULL),
mode AS ({_MODE.format(key='borrower_id', col='country', count_name='n_rows', src='risky')})
SELECT a.borrower_id, a.outstanding_balance, a.delayed_days, a.loan_duration, m.country
FROM (SELECT borrower_id, {S.exact_sum('outstanding_balance')} AS outstanding_balance,
             max(delayed_days) AS delayed_days, max(loan_duration) AS loan_duration
      FROM risky GROUP BY borrower_id) a LEFT JOIN mode m ON a.borrower_id = m.borrower_id
"""

BORROWER_MODAL_COUNTRY_SQL = f"""
WITH rows AS (SELECT trim(borrower_id, ' ') AS borrower_id, country FROM loan_snapshots
              WHERE borrower_id IS NOT NULL AND trim(borrower_id, ' ') <> '')
SELECT borrower_id, country, n_rows, n_values AS n_countries FROM (
{_MODE.format(key='borrower_id', col='country', count_name='n_rows', src='rows')})
"""

DEFAULT_CLASS_SHARES_SQL = f"""
WITH {_FLAGS}, used AS (
  SELECT in_default FROM flags
  WHERE outstanding_balance IS NOT NULL AND loan_duration IS NOT NULL AND country IS NOT NULL)
SELECT in_default, count(*) AS n_rows, count(*) / (SELECT count(*) FROM used) AS share
FROM used GROUP BY in_default
"""

PORTFOLIO_EXPOSURE_BY_COUNTRY_SQL = f"""
WITH base AS ({S.clean_snapshots_sql(carry=('country', 'days_past_due'))})
SELECT report_date, country, count(*) AS n_rows, count(DISTINCT loan_id) AS n_loans,
       {S.exact_sum('balance')} AS balance, {S.exact_sum('repayment')} AS repayment,
       count(*) FILTER (WHERE days_past_due > 0) AS n_past_term
FROM base WHERE report_date IS NOT NULL GROUP BY report_date, country
"""

LOAN_DAY_PANEL_SQL = f"""
WITH r AS (
  SELECT lower(trim(loan_id, ' ')) AS loan_id, trim(borrower_id, ' ') AS borrower_id, country, loan_duration, received_at,
         {S.parse_date('loan_issued_at')} AS loan_start, {S.parse_date('report_date_local')} AS report_date,
         outstanding_balance AS b, repaid_amount_day AS p,
         {S.elapsed_days('loan_issued_at', S.parse_date('report_date_local'))} AS days_due
  FROM loan_snapshots WHERE {S.filled('loan_id')} AND {S.filled('borrower_id')}),
k AS (SELECT * FROM r WHERE report_date >= loan_start),
l AS (SELECT loan_id, max(borrower_id) AS borrower_id, max(country) AS country, min(loan_start) AS loan_start,
             max(loan_duration) AS loan_duration FROM k GROUP BY loan_id),
d AS (SELECT loan_id, report_date, max(days_due) AS days_due,
             arg_max(b, (received_at, b)) FILTER (b >= 0) AS balance, arg_max(p, (received_at, p)) FILTER (p >= 0) AS repayment
      FROM k GROUP BY loan_id, report_date),
j AS (SELECT *, report_date - loan_start AS loan_age, greatest(days_due - loan_duration, 0) AS late FROM d JOIN l USING (loan_id))
SELECT loan_id, report_date, borrower_id, country, loan_start, loan_duration, balance, repayment, loan_age,
       CASE WHEN loan_duration IS NOT NULL THEN late END AS delayed_days,
       CASE WHEN loan_duration IS NULL THEN NULL WHEN late = 0 THEN 'current' WHEN late <= 30 THEN '1-30'
            WHEN late <= 60 THEN '31-60' WHEN late <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM j
"""

DELINQUENCY_ROLL_RATES_SQL = f"""
WITH w AS (SELECT loan_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start, arg_max(bucket, report_date) AS bucket
           FROM ({LOAN_DAY_PANEL_SQL}) WHERE bucket IS NOT NULL GROUP BY ALL)
SELECT *, n_loans / sum(n_loans) OVER (PARTITION BY week_start, from_bucket) AS share
FROM (SELECT a.week_start, a.bucket AS from_bucket, b.bucket AS to_bucket, count(*) AS n_loans
      FROM w a JOIN w b ON a.loan_id = b.loan_id AND b.week_start = a.week_start + 7 GROUP BY ALL)
"""

VINTAGE_DELAY_CURVES_SQL = f"""
WITH p AS (SELECT *, CAST(date_trunc('month', loan_start) AS DATE) AS issue_month FROM ({LOAN_DAY_PANEL_SQL}) WHERE delayed_days IS NOT NULL),
c AS (SELECT issue_month, count(DISTINCT loan_id) AS n_cohort FROM p GROUP BY issue_month)
SELECT issue_month, loan_age, count(*) AS n_reported, count_if(delayed_days > 10) AS n_delayed, n_cohort,
       count_if(delayed_days > 10) / count(*) AS delay_rate, count_if(delayed_days > 10) / n_cohort AS cohort_delay_rate
FROM p JOIN c USING (issue_month) GROUP BY issue_month, loan_age, n_cohort
"""
