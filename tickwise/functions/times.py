"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range a timestamp can hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_s) -> Column:
    """UTC timestamp of an epoch in seconds, cut toward zero to whole seconds.

    Null when the epoch is null, not finite, or its second falls outside years 0001 to 9999 (an epoch
    written in milliseconds lands far beyond that range).
    """
    secs = _col(epoch_s).try_cast("bigint")
    ok = secs.between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND))
    return F.when(ok, F.timestamp_seconds(secs))


def ntz_as_utc(ts_ntz) -> Column:
    """Read a wall-clock timestamp without time zone as a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(ts_ntz)).cast("timestamp")


def utc_text(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp written as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), _col(ts)), pattern)
