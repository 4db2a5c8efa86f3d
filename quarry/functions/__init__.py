"""Column expressions shared by the operators and reports."""

from quarry.functions.columns import (
    bin_right_closed,
    classify_first_match,
    extract_leading_amount,
    null_tokens,
    recode_else_keep,
    recode_else_null,
    truncated_mod,
    utc_date,
    utc_month_start,
    whole_hours_between,
    whole_years_between,
)

__all__ = [
    "bin_right_closed",
    "classify_first_match",
    "extract_leading_amount",
    "null_tokens",
    "recode_else_keep",
    "recode_else_null",
    "truncated_mod",
    "utc_date",
    "utc_month_start",
    "whole_hours_between",
    "whole_years_between",
]
