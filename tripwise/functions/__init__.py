"""Column expressions used by the operators; all are built-in Spark functions."""

from tripwise.functions.csv_fields import csv_fields, trim_space, unquote
from tripwise.functions.periods import Period, month_period, period
from tripwise.functions.time_keys import (
    canonical_time_key,
    key_to_timestamp,
    legacy_time_key,
    parse_us_datetime,
)

__all__ = [
    "Period", "canonical_time_key", "csv_fields", "key_to_timestamp", "legacy_time_key",
    "month_period", "parse_us_datetime", "period",
    "trim_space", "unquote",
]
