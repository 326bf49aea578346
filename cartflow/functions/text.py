"""Text decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD, null stays null."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))
