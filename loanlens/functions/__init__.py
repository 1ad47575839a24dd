"""Column expressions shared by the operators."""

from loanlens.functions.dates import (
    elapsed_days,
    parse_date_text,
    seconds_of_day_text,
    shift_months,
    week_of_year_monday,
    year_week_label,
)
from loanlens.functions.numeric import exact_sum, non_negative, round_half_away

__all__ = [
    "elapsed_days",
    "exact_sum",
    "non_negative",
    "parse_date_text",
    "round_half_away",
    "seconds_of_day_text",
    "shift_months",
    "week_of_year_monday",
    "year_week_label",
]
