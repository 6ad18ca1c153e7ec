"""Device beacon text lines: ``<ISO time> <device> <level> <message>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.text import utf8_text

# Time format of the first token: ISO-8601 UTC with milliseconds.
BEACON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def beacon_columns(value: Column) -> list[Column]:
    """event_time, device, level, message and extra_lines of a beacon payload, from its repaired UTF-8 text."""
    text = utf8_text(value)
    first = F.regexp_replace(F.substring_index(text, "\n", 1), r"[ \r]+$", "")
    parts = F.split(first, " ", 4)

    def tok(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i))

    return [
        F.try_to_timestamp(tok(1), F.lit(BEACON_TIME_FORMAT)).alias("event_time"),
        F.when(tok(2) != "-", tok(2)).alias("device"),
        F.upper(F.trim(tok(3))).alias("level"),
        F.coalesce(tok(4), F.when(F.size(parts) >= 3, F.lit(""))).alias("message"),
        F.size(F.filter(F.slice(F.split(text, "\n"), 2, 1 << 30),
                        lambda s: F.regexp_replace(s, r"[ \r]", "") != "")).cast("int").alias("extra_lines"),
    ]
