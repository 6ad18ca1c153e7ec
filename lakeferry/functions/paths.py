"""Archive directory names derived from a run clock."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory layout of an archive run: year/month/day/hour-minute of the run clock.
RUN_DIR_FORMAT = "yyyy/MM/dd/HH-mm"


def run_dir_suffix(epoch_ms: Column) -> Column:
    """``yyyy/MM/dd/HH-mm`` of an epoch-millisecond column, in UTC.

    Built from integer arithmetic on the UTC instant so the session time zone
    cannot shift it."""
    ts = F.timestamp_millis(epoch_ms)
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), RUN_DIR_FORMAT)


def join_dir(base: Column, suffix: Column) -> Column:
    """Append a suffix to a base directory with exactly one slash between."""
    return F.concat(F.regexp_replace(base, "/+$", ""), F.lit("/"), suffix)


def run_dir_for(base: str, run_ms: int) -> str:
    """Driver-side twin of :func:`run_dir_suffix` for a single run clock."""
    t = datetime.fromtimestamp(run_ms / 1000.0, tz=timezone.utc)
    return f"{base.rstrip('/')}/{t:%Y/%m/%d/%H-%M}"


def to_epoch_ms(value) -> int:
    """Epoch milliseconds from an int, a datetime or an ISO-8601 string."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(round(value.timestamp() * 1000))
