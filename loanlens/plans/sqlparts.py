"""SQL text pieces for the reference queries that restate each job in plain SQL (DuckDB dialect).

The reference queries run over the same parquet tables registered as views under their
table names; tests compare each job's result with its reference query.
"""

from __future__ import annotations

DATE_TEXT_REGEX = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def parse_date(x: str) -> str:
    """SQL date of a ``YYYY-MM-DD[ HH:MM:SS]`` text, null otherwise."""
    return f"(CASE WHEN regexp_full_match({x}, '{DATE_TEXT_REGEX}') THEN CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)"


def seconds_of_day(x: str) -> str:
    return (
        f"(CASE WHEN length({x}) = 19 THEN CAST(substr({x}, 12, 2) AS INTEGER) * 3600 "
        f"+ CAST(substr({x}, 15, 2) AS INTEGER) * 60 + CAST(substr({x}, 18, 2) AS INTEGER) ELSE 0 END)"
    )


def elapsed_days(start_text: str, end_date: str, floor: bool = False) -> str:
    days = f"({end_date} - {parse_date(start_text)})"
    secs = seconds_of_day(start_text)
    if floor:
        return f"(CASE WHEN {secs} > 0 THEN {days} - 1 ELSE {days} END)"
    return f"(CASE WHEN {secs} > 0 AND {days} > 0 THEN {days} - 1 ELSE {days} END)"


def non_negative(x: str) -> str:
    return f"(CASE WHEN CAST({x} AS DOUBLE) > 0 THEN CAST({x} AS DOUBLE) ELSE 0.0 END)"


def round_half_away(x: str, places: int) -> str:
    scale = float(10**places)
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale} + 0.0)"


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(28,6))) AS DOUBLE)"


def shift_months(d: str, months: int) -> str:
    return f"(CAST(date_trunc('month', {d}) + INTERVAL ({months}) MONTH AS DATE) + CAST(day({d}) - 1 AS INTEGER))"


def week_monday(d: str) -> str:
    return f"CAST(floor((dayofyear({d}) + 6 - ((dayofweek({d}) + 6) % 7)) / 7) AS INTEGER)"


def year_week(d: str) -> str:
    return f"(CAST(year({d}) AS VARCHAR) || '-' || lpad(CAST({week_monday(d)} AS VARCHAR), 2, '0'))"


def filled(x: str) -> str:
    return f"({x} IS NOT NULL AND trim({x}, ' ') <> '')"


def clean_snapshots_sql(lenient: bool = False, carry: tuple[str, ...] = ()) -> str:
    """The cleaned base as a SELECT over ``loan_snapshots``."""
    cond = f"{filled('borrower_id')} AND {filled('loan_id')} AND loan_issued_at IS NOT NULL AND report_date_local IS NOT NULL"
    if not lenient:
        cond += " AND loan_issued_at <> '' AND report_date_local <> ''"
    cols = ["trim(borrower_id, ' ') AS borrower_id", "trim(loan_id, ' ') AS loan_id"]
    if not lenient:
        cols.append(f"{parse_date('loan_issued_at')} AS loan_start")
    cols += [
        f"{parse_date('report_date_local')} AS report_date",
        f"{non_negative('outstanding_balance')} AS balance",
        f"{non_negative('repaid_amount_day')} AS repayment",
        f"CAST({elapsed_days('loan_issued_at', parse_date('report_date_local'))} AS INTEGER) AS days_due",
    ]
    cols += list(carry)
    return f"SELECT {', '.join(cols)} FROM loan_snapshots WHERE {cond}"


def delay_flags_sql() -> str:
    """Raw rows with lateness past term and the rule-based flags."""
    delayed = (
        f"(CASE WHEN loan_duration IS NULL OR {parse_date('report_date_local')} IS NULL "
        f"OR {parse_date('loan_issued_at')} IS NULL THEN NULL "
        f"ELSE greatest({elapsed_days('loan_issued_at', parse_date('report_date_local'), floor=True)} - loan_duration, 0) END)"
    )
    return f"""
SELECT borrower_id, loan_id, country, report_date_local, loan_duration, outstanding_balance,
       CAST(delayed_days AS INTEGER) AS delayed_days,
       coalesce(delayed_days > 10, false) AS delay_risk,
       coalesce(outstanding_balance > 2000, false) AS high_balance,
       coalesce(loan_duration <= 36, false) AS short_loan,
       coalesce(delayed_days > 10, false) AND coalesce(outstanding_balance > 2000, false) AS risky_loan,
       CASE WHEN delayed_days > 30 THEN 1 ELSE 0 END AS in_default
FROM (SELECT *, {delayed} AS delayed_days FROM loan_snapshots)
"""
