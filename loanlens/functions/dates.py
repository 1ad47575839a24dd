"""Date handling for text dates as delivered.

Dates arrive as text. A text is a date when it is ``YYYY-MM-DD`` (a real calendar day),
optionally followed by a time ``' HH:MM:SS'``; everything else (slashes, junk, empty text)
is treated as unparsable and becomes null. All arithmetic is done on dates and seconds of
day, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date_text(col: str | Column) -> Column:
    """Date of a ``YYYY-MM-DD[ HH:MM:SS]`` text, null for anything else."""
    c = _c(col)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def seconds_of_day_text(col: str | Column) -> Column:
    """Seconds after midnight of the optional time part of a date text (0 when absent)."""
    c = _c(col)
    return F.when(
        F.length(c) == 19,
        F.substring(c, 12, 2).cast("int") * 3600
        + F.substring(c, 15, 2).cast("int") * 60
        + F.substring(c, 18, 2).cast("int"),
    ).otherwise(F.lit(0))


def elapsed_days(start_text: str | Column, end_date: str | Column, *, floor: bool = False) -> Column:
    """Whole days from the instant in ``start_text`` to midnight of ``end_date``.

    Truncates toward zero by default (issued 2025-01-01 13:00, it is 0 days old at midnight of
    2025-01-02 and 1 day old a day later); ``floor=True`` rounds down instead, which differs
    only for negative ages. Null when the start text does not parse or the end date is null.
    """
    start_day = parse_date_text(start_text)
    secs = seconds_of_day_text(start_text)
    days = F.datediff(_c(end_date), start_day)
    if floor:
        return F.when(secs > 0, days - 1).otherwise(days)
    return F.when((secs > 0) & (days > 0), days - 1).otherwise(days)


def shift_months(date: str | Column, months: int) -> Column:
    """``date`` moved by whole months, letting a day past the target month's end overflow.

    2025-05-31 minus 3 months is 2025-03-03 (the 31st of February, counted on), unlike
    ``add_months``, which clamps to 2025-02-28.
    """
    d = _c(date)
    return F.date_add(F.add_months(F.trunc(d, "MM"), months), F.dayofmonth(d) - 1)


def week_of_year_monday(date: str | Column) -> Column:
    """Week number where week 1 starts on the year's first Monday and earlier days are week 0."""
    d = _c(date)
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def year_week_label(date: str | Column) -> Column:
    """``'YYYY-WW'`` label of :func:`week_of_year_monday`."""
    d = _c(date)
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week_of_year_monday(d).cast("string"), 2, "0"))
