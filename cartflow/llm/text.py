"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: ASCII white space separates words: space, tab, line feed, vertical tab,
#: form feed and carriage return.  Every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Characters of text encoded in one go, about.
TOGETHER = 1_000_000


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; no words for null or blank text."""
    return F.array_remove(F.split(text_or_empty(text), SPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def single_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space."""
    return F.regexp_replace(text_or_empty(text), SPACE, " ")


def texts_together(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """First place and texts of stretches of a column, about a million characters
    or one text each.  Null is an empty text."""
    first, held, texts = 0, 0, []
    for place, text in enumerate(column):
        texts.append(text.as_py() or "")
        held += len(texts[-1])
        if held >= TOGETHER:
            yield first, texts
            first, held, texts = place + 1, 0, []
    if texts:
        yield first, texts
