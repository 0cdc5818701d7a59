"""Time helpers that never depend on the session time zone.

Spark formats and parses ``TIMESTAMP`` values in the session zone. These
helpers go through ``TIMESTAMP_NTZ`` wall-clock values computed from the
epoch instead, so the text they produce is always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_text(seconds: Column | str, fmt: str = TEXT_FORMAT) -> Column:
    """Unix seconds -> ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    return F.date_format(F.timestamp_add("SECOND", _col(seconds), _epoch_ntz()), fmt)


def utc_text(ts: Column | str, fmt: str = TEXT_FORMAT) -> Column:
    """An instant (``TIMESTAMP``) as text in UTC with the given pattern."""
    micros = F.unix_micros(_col(ts))
    return F.date_format(F.timestamp_add("MICROSECOND", micros, _epoch_ntz()), fmt)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def stamp_to_timestamp(text: Column | str, fmt: str) -> Column:
    """Parse UTC wall-clock text to an instant; null when it is not a valid
    time (an impossible date included)."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("+0000")), F.lit(fmt + "Z"))


def text_to_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` UTC text (as ``epoch_to_text`` writes it) back
    to an instant."""
    return stamp_to_timestamp(text, TEXT_FORMAT)
