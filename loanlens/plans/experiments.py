"""A/B split jobs: row-level and borrower-level assignment and their balance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import balances, cleaning, experiments, risk
from loanlens.plans import sqlparts as S
from loanlens.session import new_table
from loanlens.sources.tables import read_snapshots


def ab_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the row-level assignment table and returns it."""
    return new_table(_split(spark, tables_dir), "ab_split")


def borrower_ab_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the borrower-level assignment table and returns it."""
    raw = read_snapshots(spark, tables_dir)
    totals = balances.latest_total_balance(cleaning.clean_snapshots(raw))
    countries = risk.borrower_modal_country(raw).select("borrower_id", "country")
    units = totals.join(countries, "borrower_id", "inner").select("borrower_id", "country", "total_outstanding")
    return new_table(experiments.borrower_ab_split(units), "borrower_ab_split")


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_split(read_snapshots(spark, tables_dir))


def ab_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_balance_check(_split(spark, tables_dir))


def ab_debt_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_debt_gap(_split(spark, tables_dir))


def ab_country_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_country_shares(_split(spark, tables_dir))


def ab_country_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_country_pivot(_split(spark, tables_dir))


def ab_balance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.ab_balance_summary(_split(spark, tables_dir))


# Reference SQL (DuckDB) restating each job; tests compare the jobs with these.

AB_SPLIT_SQL = """
SELECT borrower_id, loan_id, country, report_date_local, balance,
       CASE WHEN rn % 2 = 1 THEN 'A' ELSE 'B' END AS arm
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY country
           ORDER BY balance DESC, md5(concat_ws(':', '42', borrower_id, loan_id, report_date_local)),
                    outstanding_balance ASC NULLS FIRST, repaid_amount_day ASC NULLS FIRST,
                    days_past_due ASC NULLS FIRST, loan_duration ASC NULLS FIRST,
                    loan_issued_at ASC NULLS FIRST, received_at ASC NULLS FIRST) AS rn
  FROM (SELECT *, coalesce(outstanding_balance, 0.0) AS balance FROM loan_snapshots WHERE country IS NOT NULL))
"""

_SPLIT = f"split AS ({AB_SPLIT_SQL})"

AB_BALANCE_CHECK_SQL = f"""
WITH {_SPLIT}
SELECT arm, count(*) AS n_rows, count(DISTINCT borrower_id) AS n_borrowers, {S.exact_sum('balance')} AS debt
FROM split GROUP BY arm
"""

AB_DEBT_GAP_SQL = f"""
WITH {_SPLIT},
s AS (SELECT coalesce({S.exact_sum("CASE WHEN arm = 'A' THEN balance END")}, 0.0) AS a,
             coalesce({S.exact_sum("CASE WHEN arm = 'B' THEN balance END")}, 0.0) AS b FROM split)
SELECT CASE WHEN a + b <> 0 THEN abs(a - b) / ((a + b) / 2.0) * 100.0 END AS debt_diff_pct FROM s
"""

_SHARES = """
shares AS (SELECT arm, country, count(*) / sum(count(*)) OVER (PARTITION BY arm) AS share
           FROM split GROUP BY arm, country)
"""

AB_COUNTRY_SHARES_SQL = f"""
WITH {_SPLIT}, {_SHARES}
SELECT arm, country, {S.round_half_away('share', 3)} AS share FROM shares
"""

AB_COUNTRY_PIVOT_SQL = f"""
WITH {_SPLIT}, {_SHARES}
SELECT country, coalesce(max(CASE WHEN arm = 'A' THEN share END), 0.0) AS share_a,
       coalesce(max(CASE WHEN arm = 'B' THEN share END), 0.0) AS share_b
FROM shares GROUP BY country
"""

AB_BALANCE_SUMMARY_SQL = f"""
WITH {_SPLIT}
SELECT arm, count(*) AS n, {S.exact_sum('balance')} / count(*) AS mean, stddev_samp(balance) AS std,
       min(balance) AS min, quantile_cont(balance, 0.25) AS p25, quantile_cont(balance, 0.5) AS p50,
       quantile_cont(balance, 0.75) AS p75, max(balance) AS max
FROM split GROUP BY arm
"""

BORROWER_AB_SPLIT_SQL = f"""
WITH base AS ({S.clean_snapshots_sql()}),
tot AS (
  SELECT borrower_id, total FROM (
    SELECT borrower_id, report_date, {S.exact_sum('balance')} AS total,
           row_number() OVER (PARTITION BY borrower_id ORDER BY report_date DESC) AS rn
    FROM base WHERE report_date IS NOT NULL GROUP BY borrower_id, report_date) WHERE rn = 1),
rows AS (SELECT trim(borrower_id, ' ') AS borrower_id, country FROM loan_snapshots
         WHERE borrower_id IS NOT NULL AND trim(borrower_id, ' ') <> '' AND country IS NOT NULL),
mode AS (
  SELECT borrower_id, country FROM (
    SELECT borrower_id, country, row_number() OVER (PARTITION BY borrower_id ORDER BY n DESC, country) AS rn
    FROM (SELECT borrower_id, country, count(*) AS n FROM rows GROUP BY borrower_id, country)) WHERE rn = 1),
units AS (SELECT t.borrower_id, m.country, t.total AS total_outstanding FROM tot t JOIN mode m USING (borrower_id))
SELECT borrower_id, country, total_outstanding, CASE WHEN rn % 2 = 1 THEN 'A' ELSE 'B' END AS arm FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_outstanding DESC,
                               md5(concat_ws(':', '42', borrower_id)), borrower_id) AS rn FROM units)
"""
