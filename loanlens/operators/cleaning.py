"""The cleaned snapshot base shared by the portfolio reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import elapsed_days, non_negative, parse_date_text


def _filled_id(col: str) -> Column:
    return F.col(col).isNotNull() & (F.trim(F.col(col)) != "")


def valid_key_filter(raw: DataFrame, *, keep_empty_dates: bool = False) -> DataFrame:
    """Rows whose ids are non-blank after trimming spaces and whose date texts are present.

    With ``keep_empty_dates`` an empty date text ``''`` is allowed (it parses to null).
    """
    cond = _filled_id("borrower_id") & _filled_id("loan_id")
    for c in ("loan_issued_at", "report_date_local"):
        cond = cond & F.col(c).isNotNull()
        if not keep_empty_dates:
            cond = cond & (F.col(c) != "")
    return raw.filter(cond)


def clean_snapshots(raw: DataFrame, *, lenient: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned base: valid keys, space-trimmed ids, parsed dates, amounts clamped at 0, loan age.

    ``days_due`` is the loan's age: whole days from the issue instant to report midnight,
    truncated toward zero. Repeated rows stay. ``lenient=True`` keeps empty report dates
    (as null) and leaves out ``loan_start``. ``carry`` names raw columns to keep alongside,
    such as ``country``.
    """
    kept = valid_key_filter(raw, keep_empty_dates=lenient)
    cols = [
        F.trim("borrower_id").alias("borrower_id"),
        F.trim("loan_id").alias("loan_id"),
    ]
    if not lenient:
        cols.append(parse_date_text("loan_issued_at").alias("loan_start"))
    cols += [
        parse_date_text("report_date_local").alias("report_date"),
        non_negative("outstanding_balance").alias("balance"),
        non_negative("repaid_amount_day").alias("repayment"),
        elapsed_days("loan_issued_at", parse_date_text("report_date_local")).alias("days_due"),
    ]
    cols += [F.col(c) for c in carry]
    return kept.select(*cols)


def lenient_clean_snapshots(raw: DataFrame) -> DataFrame:
    """Cleaning used by the per-loan recovery report: empty report dates kept as null."""
    return clean_snapshots(raw, lenient=True)
