"""Date and time functions for observations.

Timestamps are wall-clock strings without a time zone. Jobs sort and subtract them as whole seconds
since 1970-01-01 00:00:00 on the same clock. These functions never convert through the session time
zone, so daylight saving time neither shifts a timestamp nor changes the length of a day.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.columns import ColumnOrName, col

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Dates that map to a monthly partition. Limiting the year range bounds the number of partitions.
PARTITION_DATE_PATTERN = "(19|20)[0-9]{2}-(0[1-9]|1[0-2])-[0-3][0-9]"


def month_sql(column: str) -> str:
    """Return SQL for a string column's month partition: its ``yyyy-MM`` date prefix, or ``other``."""
    return f"if({column} RLIKE '^{PARTITION_DATE_PATTERN}', substring({column}, 1, 7), 'other')"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _has_three_parts(text: ColumnOrName, separator: str) -> Column:
    without_separators = F.replace(col(text), F.lit(separator), F.lit(""))
    return F.octet_length(text) - F.octet_length(without_separators) == 2


def has_timestamp_parts(
    date_col: ColumnOrName = "data", time_col: ColumnOrName = "hora"
) -> Column:
    """Check that the date and time have three components each, without validating their values."""
    return F.coalesce(
        _has_three_parts(date_col, "-") & _has_three_parts(time_col, ":"), F.lit(False)
    )


def split_timestamp(
    date_col: ColumnOrName = "data", time_col: ColumnOrName = "hora"
) -> tuple[Column, Column]:
    """Split the date and time into two arrays of string components."""
    return F.split(date_col, "-"), F.split(time_col, ":")


def format_snapshot_timestamp(
    date_col: ColumnOrName = "data", time_col: ColumnOrName = "hora"
) -> Column:
    """Format the date and time as ``HH:mm:ss - dd/MM/yyyy``."""
    date_parts, _ = split_timestamp(date_col, time_col)
    return F.concat(
        col(time_col), F.lit(" - "), F.array_join(F.reverse(date_parts), "/")
    )


def format_history_timestamp(
    date_col: ColumnOrName = "data", time_col: ColumnOrName = "hora"
) -> Column:
    """Format the date and time as ``yyyy-MM-dd HH:mm:ss``."""
    return F.concat(col(date_col), F.lit(" "), col(time_col))


def format_capture_timestamp(fetched_at: ColumnOrName) -> tuple[Column, Column]:
    """Format a capture timestamp as ``data`` and ``hora`` columns, truncated to the second."""
    text = col(fetched_at).cast("string")
    time_col = F.substring(F.substring_index(text, " ", -1), 1, 8)
    return F.substring_index(text, " ", 1).alias("data"), time_col.alias("hora")


def repair_date(date_col: ColumnOrName) -> Column:
    """Convert ``dd/MM/yyyy`` to ``yyyy-MM-dd``, leaving other strings unchanged."""
    return F.regexp_replace(
        date_col, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
    )


def parse_date(date_col: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, or return null if it is invalid."""
    return F.when(
        col(date_col).rlike(rf"\A{_DATE_PATTERN}\z"), col(date_col).try_cast("date")
    )


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to an interval since the epoch, which can be negated or cast to seconds."""
    return col(timestamp) - _epoch()


def parse_epoch_seconds(
    date_col: ColumnOrName = "data", time_col: ColumnOrName = "hora"
) -> Column:
    """Parse the date and time as epoch seconds, or return null if they are invalid."""
    text = format_history_timestamp(date_col, time_col)
    timestamp = F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )
    return interval_since_epoch(timestamp).cast("long")


def seconds_to_timestamp_ntz(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ."""
    return _epoch() + col(epoch_seconds).cast("interval second")


def seconds_to_epoch_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to days since 1970-01-01."""
    return F.floor(col(epoch_seconds) / DAY).cast("int")


def seconds_to_date(epoch_seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(seconds_to_epoch_day(epoch_seconds))


def seconds_to_week_start(epoch_seconds: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``epoch_seconds``."""
    return F.trunc(seconds_to_date(epoch_seconds), "week")


def seconds_to_month_start(epoch_seconds: ColumnOrName) -> Column:
    """Return the first day of the month containing ``epoch_seconds``."""
    return F.trunc(seconds_to_date(epoch_seconds), "month")


def date_to_epoch_seconds(date_col: ColumnOrName) -> Column:
    """Convert a date to epoch seconds at the start of that day."""
    return F.unix_date(date_col).cast("long") * DAY


def date_to_epoch_day(day: date) -> int:
    """Convert a Python date to days since 1970-01-01, consistent with ``seconds_to_epoch_day``."""
    return (day - date(1970, 1, 1)).days
