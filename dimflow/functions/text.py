"""Text defaults of the common document and time formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text put in place of a missing title, url or content.
NA = "N/A"
# Start of epoch time, as a zone-less timestamp literal.
EPOCH = "1970-01-01 00:00:00"


def blank_to_na(c: Column) -> Column:
    """NULL or empty text becomes ``N/A``; anything else (even a space) is kept."""
    return F.when(c.isNull() | (c == ""), F.lit(NA)).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Empty text becomes NULL."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def hour_start(ts_ntz: Column) -> Column:
    """Start of the UTC hour of a zone-less timestamp, with no session time zone involved."""
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, ts_ntz)
    return F.timestamp_add("SECOND", F.floor(secs / 3600) * 3600, epoch)


def epoch_text(seconds: Column) -> Column:
    """UTC ``yyyy-MM-dd HH:mm:ss`` of epoch seconds, independent of the session
    time zone (a zone-less timestamp shifted by the seconds, cast to text)."""
    ts = F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz"))
    return ts.cast("string")
