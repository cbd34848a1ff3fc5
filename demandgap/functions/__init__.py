"""Column-to-column expressions: header parsing, number reading and display formatting."""
from demandgap.functions.headers import (
    clean_header,
    header_month,
    month_label,
    normalised_header,
    parse_month_text,
)
from demandgap.functions.numbers import NUMBER_PATTERN, coerce_quantity, is_missing_marker, read_cell

__all__ = [
    "NUMBER_PATTERN",
    "clean_header",
    "coerce_quantity",
    "header_month",
    "is_missing_marker",
    "month_label",
    "normalised_header",
    "parse_month_text",
    "read_cell",
]
