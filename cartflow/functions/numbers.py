"""Reading amounts and prices that arrive as JSON numbers or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent.  Text such
# as "12,50", "n/a", "1.5d" or "Infinity" is not a number here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text) -> Column:
    """True when the text, trimmed of spaces, is a decimal number."""
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def parse_number(text) -> Column:
    """The value of a JSON number or numeric text as a double.

    Spaces around the text are ignored and ``NaN`` is kept as NaN.  Anything
    else (empty text, decimal commas, words, booleans, lists) gives null.
    """
    trimmed = F.trim(_col(text))
    return (F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
            .when(trimmed == F.lit("NaN"), F.lit(float("nan"))))


def to_money(text, precision: int = 18, scale: int = 2) -> Column:
    """A numeric text as ``decimal(precision, scale)``, rounded half up.

    NaN, unparsable text and values out of range give null.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN),
                  trimmed.try_cast(f"decimal({precision},{scale})"))
