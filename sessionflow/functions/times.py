"""Time conversions (session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of the fixed reference instant the absolute-minute feature counts from.
ABS_MINUTES_EPOCH = 1546308000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_plus_ms(day, ms) -> Column:
    """Date at 00:00 UTC plus a millisecond offset (may pass one day) as a timestamp."""
    micros = F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000) + _col(ms) * F.lit(1000)
    return F.timestamp_micros(micros)


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds cut down to whole seconds."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def parse_iso_zoned(text) -> Column:
    """ISO-8601 text with a zone and any or no fraction of a second ('-0400', 'Z', '+00:00'); null when not such a valid time."""
    t = _col(text)
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
    )
