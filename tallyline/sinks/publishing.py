"""Publishing sales by time range, each sale once, however the asked ranges overlap.

Every published range has a folder of its own that is named for it. These names are the
record of what was published: a new request only publishes the gaps between them. A folder
whose write did not finish does not count and is written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import messages
from tallyline.session import folder_names, path_exists
from tallyline.sinks.writers import export_parquet

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(time: str) -> int:
    """An ISO-8601 time as microseconds since 1970; without a zone it is UTC."""
    moment = dt.datetime.fromisoformat(time)
    return ((moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)) - _EPOCH) // dt.timedelta(microseconds=1)


def unpublished(after: int, until: int, published: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of the range (after, until] that no published range covers."""
    gaps = []
    for start, end in sorted(published):
        if start > after and after < until:
            gaps.append((after, min(start, until)))
        after = max(after, end)
    return gaps + [(after, until)] * (after < until)


def published_ranges(spark: SparkSession, out: str) -> list[tuple[int, int]]:
    named = [tuple(map(int, name.split("_"))) for name in folder_names(spark, out) if name.replace("_", "").isdigit()]
    return [(a, b) for a, b in named if path_exists(spark, f"{out}/{a}_{b}/_SUCCESS")]


def publish_sales(events: DataFrame, after: str, until: str, out: str) -> DataFrame:
    """Publish what is new in after < event_time <= until, and return all messages of that range."""
    spark = events.sparkSession
    first, last = micros(after), micros(until)
    between = lambda time, a, b: (time > F.timestamp_micros(F.lit(a))) & (time <= F.timestamp_micros(F.lit(b)))
    for a, b in unpublished(first, last, published_ranges(spark, out)):
        picked = events.where(between(F.col("event_time"), a, b))
        export_parquet(picked.select(messages.message_key().alias("msg_key"), messages.sale_event_message().alias("payload")),
                       f"{out}/{a}_{b}")
    touched = [f"{out}/{a}_{b}" for a, b in published_ranges(spark, out) if a < last and b > first]
    schema = "msg_key binary, payload string"
    stored = spark.read.schema(schema).parquet(*touched) if touched else spark.createDataFrame([], schema)
    return stored.where(between(F.get_json_object("payload", "$.event_time").cast("timestamp"), first, last))
