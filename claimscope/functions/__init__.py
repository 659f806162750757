"""Column expressions shared by the operators; all are Spark built-ins."""

from claimscope.functions.parsing import (
    NUMBER_PATTERN,
    is_blank,
    not_blank_or_unknown,
    parse_claim_date,
    parse_number,
    blank_to,
    null_if_export_blank,
)

__all__ = [
    "NUMBER_PATTERN",
    "is_blank",
    "not_blank_or_unknown",
    "parse_claim_date",
    "parse_number",
    "blank_to",
    "null_if_export_blank",
]
