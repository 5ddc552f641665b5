"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from tidemark.functions.dates import (
    OPEN_END,
    covers,
    fallback_date,
    interval_end,
    strict_date,
)
from tidemark.functions.predicates import eligible, non_blank_customer
from tidemark.functions.text import clean_field, normalised_identifier, strip_white

__all__ = [
    "OPEN_END",
    "clean_field",
    "covers",
    "eligible",
    "fallback_date",
    "interval_end",
    "non_blank_customer",
    "normalised_identifier",
    "strict_date",
    "strip_white",
]
