"""Shared column expressions: dates and tenure, exact rounding, text matching,
a repeatable uniform number per key."""

from staffline.functions.columns import (
    OPEN_END, as_of_date, as_of_midnight, calendar_years, completed_years, contains_ci, exact_mean, exact_ratio,
    truncated_quotient,
    fractional_years, is_open, round_half_away, starts_with_ci, uniform, whole_days,
)

__all__ = [
    "OPEN_END", "as_of_date", "as_of_midnight", "calendar_years", "contains_ci", "exact_mean",
    "completed_years", "exact_ratio", "truncated_quotient",
    "fractional_years", "is_open", "round_half_away", "starts_with_ci", "uniform", "whole_days",
]
