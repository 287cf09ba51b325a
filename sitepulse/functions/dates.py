"""Date and micro-batch expressions.

All of them are independent of ``spark.sql.session.timeZone``: days are
computed from epoch arithmetic (UTC) or through an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the range of event timestamps that map to a calendar day.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

MS_PER_DAY = 86_400_000
BATCH_SECONDS = 5


def epoch_ms_to_day(ms: Column, tz: str = "UTC") -> Column:
    """Calendar day of an epoch-millisecond instant in time zone ``tz``.

    Callers must keep ``ms`` inside ``MIN_EPOCH_MS..MAX_EPOCH_MS``.
    """
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    wall_utc = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc).cast("date")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MS_PER_DAY * 1000)).cast("int"))


def batch_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned ``seconds`` interval holding ``ts``.

    This is the arrival-time micro-batch of the streaming jobs: records that
    arrive in ``[k*5 s, (k+1)*5 s)`` form batch ``k``.
    """
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))
