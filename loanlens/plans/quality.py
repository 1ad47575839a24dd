"""Data-quality jobs over the raw snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import quality
from loanlens.plans import sqlparts as S
from loanlens.schema import RAW_COLUMNS, RAW_SCHEMA, SNAPSHOT_COLUMNS
from loanlens.session import new_table
from loanlens.sources.tables import read_snapshots


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(read_snapshots(spark, tables_dir))


def null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_rows(read_snapshots(spark, tables_dir), "outstanding_balance")


def loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the loan with the most rows, a stand-in for an id picked by an analyst."""
    return quality.history_of_busiest_loan(read_snapshots(spark, tables_dir))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_profile(read_snapshots(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_count(read_snapshots(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.numeric_summary(read_snapshots(spark, tables_dir))


def date_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_order_violations(read_snapshots(spark, tables_dir))


def report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.report_gaps(read_snapshots(spark, tables_dir))


def gap_loan_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.gap_loan_count(quality.report_gaps(read_snapshots(spark, tables_dir)))


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the per-day scorecard table and returns it."""
    card = quality.quality_scorecard(read_snapshots(spark, tables_dir))
    return new_table(card, "quality_scorecard")


def snapshot_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.snapshot_restatements(read_snapshots(spark, tables_dir))


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_audit(read_snapshots(spark, tables_dir))


# Reference SQL (DuckDB) restating each job; tests compare the jobs with these.

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM loan_snapshots"
    for c in RAW_COLUMNS
)

NULL_ROWS_SQL = "SELECT * FROM loan_snapshots WHERE outstanding_balance IS NULL"

LOAN_HISTORY_SQL = """
WITH pick AS (SELECT loan_id FROM loan_snapshots WHERE loan_id IS NOT NULL AND trim(loan_id, ' ') <> ''
              GROUP BY loan_id ORDER BY count(*) DESC, loan_id LIMIT 1)
SELECT * FROM loan_snapshots WHERE loan_id IN (SELECT loan_id FROM pick)
ORDER BY report_date_local, received_at
"""

_TYPE_NAMES = {"string": "string", "int": "int", "double": "double", "timestamp_ntz": "timestamp"}

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{_TYPE_NAMES[f.dataType.simpleString()]}' AS data_type, "
    f"count({f.name}) AS n_non_null, count(*) AS n_rows FROM loan_snapshots"
    for f in RAW_SCHEMA.fields
)

_CONTENT = ", ".join(SNAPSHOT_COLUMNS)

DUPLICATE_COUNT_SQL = f"""
SELECT CAST((SELECT count(*) FROM loan_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT {_CONTENT} FROM loan_snapshots)) AS BIGINT) AS n_duplicates,
       CAST((SELECT count(*) FROM loan_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_snapshots)) AS BIGINT) AS n_exact
"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, {S.exact_sum(c)} / count({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max FROM loan_snapshots"""
    for c in ["loan_duration", "outstanding_balance", "repaid_amount_day", "days_past_due"]
)

DATE_ORDER_VIOLATIONS_SQL = """
SELECT * FROM loan_snapshots
WHERE loan_issued_at IS NOT NULL AND report_date_local IS NOT NULL AND loan_issued_at > report_date_local
"""

REPORT_GAPS_SQL = f"""
WITH d AS (SELECT loan_id, {S.parse_date('report_date_local')} AS d FROM loan_snapshots WHERE loan_id IS NOT NULL),
s AS (SELECT loan_id, d, CAST(d - lag(d) OVER (PARTITION BY loan_id ORDER BY d) AS INTEGER) AS date_diff
      FROM d WHERE d IS NOT NULL)
SELECT loan_id, d AS report_date, date_diff FROM s WHERE date_diff IS NOT NULL AND date_diff <> 1
"""

GAP_LOAN_COUNT_SQL = f"SELECT count(DISTINCT loan_id) AS n_loans FROM ({REPORT_GAPS_SQL})"

_KEY_OK = (
    f"({S.filled('borrower_id')} AND {S.filled('loan_id')} AND loan_issued_at IS NOT NULL AND loan_issued_at <> '' "
    "AND report_date_local IS NOT NULL AND report_date_local <> '')"
)


def _bad_text(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {S.parse_date(c)} IS NULL)"


QUALITY_SCORECARD_SQL = f"""
WITH g AS (
  SELECT report_date_local, count(*) AS n_rows,
         count(*) FILTER (WHERE NOT {_KEY_OK}) AS bad_key,
         count(*) FILTER (WHERE {_bad_text('report_date_local')} OR {_bad_text('loan_issued_at')}) AS bad_date,
         count(*) FILTER (WHERE outstanding_balance IS NULL OR outstanding_balance < 0
                          OR repaid_amount_day IS NULL OR repaid_amount_day < 0) AS bad_amount,
         count(*) FILTER (WHERE received_at > CAST({S.parse_date('report_date_local')} + 1 AS TIMESTAMP)) AS late
  FROM loan_snapshots GROUP BY report_date_local),
v AS (SELECT report_date_local, count(*) AS n_distinct FROM (SELECT DISTINCT {_CONTENT} FROM loan_snapshots)
      GROUP BY report_date_local)
SELECT g.report_date_local, g.n_rows, g.bad_key, g.bad_date, g.bad_amount,
       CAST(g.n_rows - v.n_distinct AS BIGINT) AS repeated, g.late
FROM g JOIN v ON g.report_date_local IS NOT DISTINCT FROM v.report_date_local
"""

SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH g AS (
  SELECT loan_id, report_date_local, count(*) AS n_rows, min(received_at) AS first_received,
         max(received_at) AS last_received, min(outstanding_balance) AS balance_min,
         max(outstanding_balance) AS balance_max
  FROM loan_snapshots GROUP BY loan_id, report_date_local),
v AS (SELECT loan_id, report_date_local, count(*) AS n_versions
      FROM (SELECT DISTINCT {_CONTENT} FROM loan_snapshots) GROUP BY loan_id, report_date_local)
SELECT g.loan_id, g.report_date_local, g.n_rows, v.n_versions, g.first_received, g.last_received,
       g.balance_min, g.balance_max
FROM g JOIN v ON g.loan_id IS NOT DISTINCT FROM v.loan_id
             AND g.report_date_local IS NOT DISTINCT FROM v.report_date_local
WHERE v.n_versions >= 2
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH r AS (
  SELECT {S.parse_date('report_date_local')} AS report_date, received_at FROM loan_snapshots),
l AS (
  SELECT report_date,
         CAST(trunc(date_diff('microsecond', CAST(report_date AS TIMESTAMP), received_at) / 86400000000.0) AS INTEGER)
           AS lag_days
  FROM r WHERE report_date IS NOT NULL)
SELECT report_date, count(*) AS n_rows, count(*) FILTER (WHERE lag_days > 1) AS n_late,
       max(lag_days) AS max_lag_days, (count(*) FILTER (WHERE lag_days > 1)) / count(*) AS late_share
FROM l GROUP BY report_date
"""
