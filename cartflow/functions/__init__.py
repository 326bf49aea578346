"""Column expressions shared by the operators.  They do no I/O."""

from cartflow.functions.numbers import is_decimal_text, parse_number, to_money
from cartflow.functions.text import utf8_text
from cartflow.functions.timeparts import (
    hour_start, interval_start, stamp_parts, utc_date, utc_month_parts)
from cartflow.functions.words import word_tokens

__all__ = [
    "hour_start", "interval_start", "is_decimal_text", "parse_number",
    "stamp_parts", "to_money", "utc_date", "utc_month_parts", "utf8_text",
    "word_tokens",
]
