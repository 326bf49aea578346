"""Word tokens for the text-line topic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character outside ASCII letters, digits and underscore separates
# words, so "Café" gives "caf".
SEPARATOR_PATTERN = "[^A-Za-z0-9_]+"


def word_tokens(text, pattern: str = SEPARATOR_PATTERN) -> Column:
    """Lower-cased, non-empty tokens of ``text`` in order; null text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(col), pattern)
    return F.filter(parts, lambda t: t != F.lit(""))
