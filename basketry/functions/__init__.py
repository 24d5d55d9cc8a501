"""Column expressions shared by the operators: money, calendar and statistics."""

from basketry.functions.expressions import (
    calendar_days,
    elapsed_days,
    elapsed_seconds,
    line_gross,
    line_net,
    month_key,
    months_between_keys,
    parse_timestamp,
    rounded_ratio,
    round_half_up,
    to_amount,
    whole_days,
)
from basketry.functions.stats import chi_square_upper_tail, student_t_two_sided

__all__ = [
    "calendar_days",
    "chi_square_upper_tail",
    "elapsed_days",
    "elapsed_seconds",
    "line_gross",
    "line_net",
    "month_key",
    "months_between_keys",
    "parse_timestamp",
    "rounded_ratio",
    "round_half_up",
    "student_t_two_sided",
    "to_amount",
    "whole_days",
]
