"""Column-level expressions used by the operators."""

from screenwise.functions.dates import (
    age_years,
    calendar_month,
    calendar_weekday,
    parse_date,
    utc_date,
)
from screenwise.functions.recode import Rule, compile_rules, has, is_, is_lower, missing
from screenwise.functions.text import binary_label, is_blank, to_number

__all__ = [
    "Rule",
    "age_years",
    "binary_label",
    "calendar_month",
    "calendar_weekday",
    "compile_rules",
    "has",
    "is_",
    "is_blank",
    "is_lower",
    "missing",
    "parse_date",
    "to_number",
    "utc_date",
]
