"""Numeric time keys and the trip file's date-time format.

The canonical key writes a time stamp as the number yyyyMMddHHmmss: it sorts like the
time stamp. The legacy key is what older reports used: year, a 0, the month and day
without padding, then HHmmss. It is neither ordered nor unique and exists only to
compare with old results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/d/yyyy H:mm:ss; month, day and hour may drop their leading zero.
US_DATETIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
KEY_DIGITS = r"^\d{14}$"


def parse_us_datetime(text: Column) -> Column:
    """``timestamp_ntz`` from ``M/d/yyyy H:mm:ss``; null unless a real date-time.

    The shape is checked by one regex, the parts come from one split, and
    ``try_make_timestamp_ntz`` rejects impossible dates such as 2/30. No time zone is
    involved, whatever the session's zone.
    """
    parts = F.split(text, "[/ :]", -1)

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    second = part(5)
    ts = F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), second)
    return F.when(text.rlike(US_DATETIME) & (second < 60), ts)


def canonical_time_key(ts: Column) -> Column:
    """yyyyMMddHHmmss as a ``bigint``; equal keys mean equal whole seconds."""
    return (F.year(ts).cast("bigint") * 10_000_000_000
            + F.month(ts) * 100_000_000
            + F.dayofmonth(ts) * 1_000_000
            + F.hour(ts) * 10_000
            + F.minute(ts) * 100
            + F.second(ts)).cast("bigint")


def legacy_time_key(ts: Column) -> Column:
    """Year, '0', unpadded month, unpadded day, HHmmss, read as a ``bigint``."""
    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    digits = F.concat(F.year(ts).cast("string"), F.lit("0"), F.month(ts).cast("string"),
                      F.dayofmonth(ts).cast("string"), two(F.hour(ts)), two(F.minute(ts)),
                      two(F.second(ts)))
    return digits.cast("bigint")


def key_to_timestamp(key: Column) -> Column:
    """``timestamp_ntz`` of a 14-digit yyyyMMddHHmmss key; null unless a real date-time."""
    text = F.lpad(key.cast("string"), 14, "0")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ok = key.isNotNull() & text.rlike(KEY_DIGITS) & (key >= 0)
    second = part(13, 2)
    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                  part(11, 2), second)
    return F.when(ok & (second < 60), ts)
