"""Time conversions. All results are UTC instants (``TimestampType``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to an exact instant (24-hour, millisecond precision).
    Values out of a timestamp's range, such as nanoseconds, give null."""
    most = (1 << 63) // 1000
    return F.timestamp_millis(F.when((ms > -most) & (ms < most), ms))


def add_time_parts(df: DataFrame, ts: str) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``hour`` (UTC, 24-hour) of ``ts``."""
    t = F.col(ts)
    return df.withColumns({"year": F.year(t), "month": F.month(t),
                           "day": F.dayofmonth(t), "hour": F.hour(t)})


def parse_timestamp(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text that matches ``fmt`` exactly; anything else gives null."""
    return F.try_to_timestamp(text, F.lit(fmt))


def repair_timestamp(text: Column) -> Column:
    """Read a time whose separators are garbled: six runs of digits among spaces, hyphens and
    colons, the first of four digits and the others of one or two. Anything else gives null."""
    runs = F.regexp_extract_all(text, F.lit("([0-9]+)"), F.lit(1))
    padded = F.transform(runs, lambda r: F.when(F.length(r) == 1, F.concat(F.lit("0"), r)).otherwise(r))
    legible = text.rlike(r"^[ :-]*[0-9]{4}([ :-]+[0-9]{1,2}){5}[ :-]*\z")
    return parse_timestamp(F.when(legible, F.array_join(padded, " ")), "yyyy MM dd HH mm ss")


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text (optional fraction, optional offset; no offset means
    UTC); unparseable text gives null, and so does a time without a date."""
    return F.try_to_timestamp(F.when(text.rlike(r"^\s*[+-]?\d{4,}-\d"), text))


def stamp(df: DataFrame, out: str = "timestamp", at=None) -> DataFrame:
    """Add the ingestion time, or the fixed instant ``at`` (for reproducible runs)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(out, value)
