"""Time arithmetic in UTC that does not depend on the session time zone.

Intervals are computed on epoch microseconds and calendar parts on epoch
days, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_start(ts, seconds) -> Column:
    """Start of the ``seconds``-long interval, counted from the epoch, holding ``ts``.

    ``seconds`` may be a number or a Column.
    """
    micros = F.unix_micros(_col(ts))
    width = (F.lit(seconds) if not isinstance(seconds, Column) else seconds).cast("long") * _MICROS
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_start(ts) -> Column:
    return interval_start(ts, 3600)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_month_parts(ts, month_base: int = 0) -> dict[str, Column]:
    """UTC year and month; ``month_base=0`` makes January 0."""
    day = utc_date(ts)
    return {
        "year": F.year(day),
        "month": (F.month(day) - 1 + month_base).cast("int"),
    }


def stamp_parts(ts, month_base: int = 0) -> dict[str, Column]:
    """The stamp written beside affinity rows: year, month, day, hour, min.

    The month is zero-based by default, as the affinity tables store it.
    """
    seconds = F.unix_seconds(_col(ts))
    day = utc_date(ts)
    return {
        "year": F.year(day),
        "month": (F.month(day) - 1 + month_base).cast("int"),
        "day": F.dayofmonth(day),
        "hour": F.floor(F.pmod(seconds, 86400) / 3600).cast("int"),
        "min": F.floor(F.pmod(seconds, 3600) / 60).cast("int"),
    }
