"""Options for Spark's Kafka source and sink, built from this package's tables.

When the Kafka connector is on the classpath, the same ranges and positions
that drive the table scans become ``format("kafka")`` options: ranges map to
``assign`` plus ``startingOffsets``/``endingOffsets`` JSON, time bounds to the
timestamp options.  Connection settings pass through with the ``kafka.``
prefix; there are no built-in addresses.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone


def assign(partitions: dict[str, list[int]]) -> str:
    """The ``assign`` option: topics with their partition lists."""
    return json.dumps({t: sorted(ps) for t, ps in sorted(partitions.items())})


def offsets_json(positions: dict[tuple[str, int], int]) -> str:
    """Per-partition offsets; -2 means earliest and -1 latest."""
    out: dict[str, dict[str, int]] = {}
    for (t, p), off in sorted(positions.items()):
        out.setdefault(t, {})[str(p)] = int(off)
    return json.dumps(out)


def batch_read_options(ranges, bootstrap: str, extra: dict | None = None) -> dict[str, str]:
    """Options for ``spark.read.format("kafka")`` covering (topic, partition, from, until) ranges."""
    live = [(t, p, a, b) for t, p, a, b in ranges if a < b]
    if not live:
        raise ValueError("no non-empty range to read")
    parts: dict[str, list[int]] = {}
    for t, p, _, _ in live:
        parts.setdefault(t, []).append(p)
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "assign": assign(parts),
        "startingOffsets": offsets_json({(t, p): a for t, p, a, _ in live}),
        "endingOffsets": offsets_json({(t, p): b for t, p, _, b in live}),
        "failOnDataLoss": "true",
    }
    opts.update({f"kafka.{k}" if not k.startswith("kafka.") else k: v for k, v in (extra or {}).items()})
    return opts


def time_read_options(topics: list[str], bootstrap: str, start: datetime, end: datetime | None = None) -> dict[str, str]:
    """Options for ``spark.read.format("kafka")`` from the first record stamped at or after ``start`` up to, and
    without, the first one stamped at or after ``end`` (the log's end if None).

    Times need a time zone.  Partitions without a record since ``start`` give no rows."""
    if start.tzinfo is None or (end is not None and end.tzinfo is None):
        raise ValueError("times need a time zone")
    if end is not None and end < start:
        raise ValueError("end lies before start")
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(sorted(topics)),
            "startingTimestamp": _millis(start), "startingOffsetsByTimestampStrategy": "latest",
            "failOnDataLoss": "true"}
    return opts if end is None else opts | {"endingTimestamp": _millis(end)}


def _millis(at: datetime) -> str:
    """Milliseconds since 1970, rounded up: Kafka stamps records in whole milliseconds."""
    return str(-((datetime(1970, 1, 1, tzinfo=timezone.utc) - at) // timedelta(milliseconds=1)))


def stream_options(topics: list[str], bootstrap: str, starting: str | dict = "earliest",
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")``."""
    if starting not in ("earliest", "latest") and not isinstance(starting, dict):
        raise ValueError("starting must be 'earliest', 'latest' or a position map")
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(sorted(topics)),
            "startingOffsets": starting if isinstance(starting, str) else offsets_json(starting)}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def sink_options(topic: str, bootstrap: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")``; rows need key and value columns."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic}
