"""Jobs over decoded ad events: crediting conversions to clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions import json_payloads as J
from lakeferry.functions.text import trim_unicode_ws
from lakeferry.operators.records import of_topic
from lakeferry.plans.convert_jobs import _AD_JSON_CTE
from lakeferry.session import prepare
from lakeferry.sources import tables as T

AD_TOPIC = "ad_impressions"
# Milliseconds of one device's events that a task orders at once.
SPAN_MS = 600_000


def latest_before(rows: DataFrame, keys: list[str], time_col: str, candidate: Column, span: int) -> DataFrame:
    """Attach ``latest``: of the rows with the same ``keys`` and a time up to the row's own, the greatest ``candidate``.

    ``candidate`` is a struct that starts with the time, or null for rows that are none.  Rows are ordered within spans
    of time only; what earlier spans had comes from one summary row for each.  So a key with very many rows is spread over
    tasks, and no row is paired with another."""
    x = rows.withColumns({"_c": candidate, "_span": F.floor(F.col(time_col) / F.lit(span))})
    inside = Window.partitionBy(*keys, "_span").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = x.groupBy(*keys, "_span").agg(F.max("_c").alias("_last")).withColumn("_before", F.max("_last").over(earlier)).drop("_last")
    return x.withColumn("_inside", F.max("_c").over(inside)).join(spans, [*keys, "_span"]).withColumn(
        "latest", F.coalesce("_inside", "_before")).drop("_c", "_span", "_inside", "_before")


def conversion_last_click(log: DataFrame) -> DataFrame:
    """Each conversion with the last click on the same device at or before its time, however old.

    Of clicks at the same time the one with the greatest partition, then offset, counts."""
    events = J.decode_ad_events(of_topic(log, AD_TOPIC), ["partition", "offset"], ["event", "event_time", "device_id", "campaign_id"])
    # Copies of a record give equal rows.
    events = events.distinct().where("event_time is not null and device_id is not null").withColumn("event", F.lower(trim_unicode_ws("event")))
    events = events.where(F.col("event").isin("click", "conversion"))
    click = F.when(F.col("event") == "click", F.struct("event_time", "partition", "offset", "campaign_id"))
    found = latest_before(events, ["device_id"], "event_time", click, SPAN_MS).where("event = 'conversion'")
    return found.select("partition", "offset", "device_id", "event_time", F.col("latest.partition").alias("click_partition"),
                        F.col("latest.offset").alias("click_offset"), F.col("latest.campaign_id").alias("click_campaign_id"))


def conversion_last_click_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credit every ad conversion of the log to its last click."""
    prepare(spark)
    return conversion_last_click(T.read_log(spark, folder))


CONVERSION_LAST_CLICK_SQL = f"""
WITH {_AD_JSON_CTE},
v AS (SELECT *, lower(regexp_replace(event, '^[\\s\\x{{00A0}}\\x1C-\\x1F]+|[\\s\\x{{00A0}}\\x1C-\\x1F]+$', '', 'g')) AS name
      FROM e WHERE event IS NOT NULL AND event_time IS NOT NULL AND device_id IS NOT NULL)
SELECT c."partition", c."offset", c.device_id, c.event_time,
       arg_max(k."partition", (k.event_time, k."partition", k."offset")) AS click_partition,
       arg_max(k."offset", (k.event_time, k."partition", k."offset")) AS click_offset,
       arg_max({{'c': k.campaign_id}}, (k.event_time, k."partition", k."offset")).c AS click_campaign_id
FROM v c LEFT JOIN v k ON k.name = 'click' AND k.device_id = c.device_id AND k.event_time <= c.event_time
WHERE c.name = 'conversion' GROUP BY ALL
"""
