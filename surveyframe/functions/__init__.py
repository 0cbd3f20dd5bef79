"""Scalar column functions: missing-value rules, formatting and distributions."""

from surveyframe.functions.exprs import (
    chi_squared_sf,
    clamp,
    critical_value,
    decimal_number,
    fixed_decimals,
    floor_div,
    format_count,
    format_interval,
    format_p_value,
    if_else,
    int_code,
    isin_or_false,
    nullify_negative,
    pad_left,
    quoted,
    safe_div,
    strip_ws,
    utc_date,
)

__all__ = [
    "chi_squared_sf",
    "clamp",
    "critical_value",
    "decimal_number",
    "fixed_decimals",
    "floor_div",
    "format_count",
    "format_interval",
    "format_p_value",
    "if_else",
    "int_code",
    "isin_or_false",
    "nullify_negative",
    "pad_left",
    "quoted",
    "safe_div",
    "strip_ws",
    "utc_date",
]
