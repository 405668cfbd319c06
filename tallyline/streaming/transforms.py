"""Transforms of the live sale stream. Each accepts a streaming or a batch
DataFrame of typed sale events (see ``tallyline.sources.feed``).

Alerts and metric points need no state. The windowed metric tables are in
``tallyline.streaming.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import plain_amount, seconds_between

ALERT_THRESHOLD = 1000
POINT_THRESHOLD = 10000


def arrival_freshness(messages: DataFrame, target_seconds: int = 60,
                      lateness: str = "10 minutes") -> DataFrame:
    """Per arrival hour: messages, timed messages, those that missed the real-time
    target and the worst event-to-arrival delay. Arrival times rise within a shard,
    so a short watermark on them closes each hour soon after it ends."""
    delay = seconds_between(F.col("arrival_time"), F.col("event_time"))
    return (messages.withWatermark("arrival_time", lateness)
            .groupBy(F.window("arrival_time", "1 hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("event_time").alias("timed"),
                 F.count_if(delay > target_seconds).alias("over_target"),
                 F.max(delay).alias("max_delay_seconds"))
            .select(F.col("window.start").alias("arrival_hour"), "messages", "timed", "over_target",
                    "max_delay_seconds"))


def large_sale_alerts(events: DataFrame, threshold: float = ALERT_THRESHOLD,
                      keep: tuple[str, ...] = ("shard", "msg_offset")) -> DataFrame:
    """One WARN alert per sale strictly above the threshold, stamped with the
    sale's own event time and naming the client and the amount."""
    big = events.where((F.col("amount") > F.lit(threshold)) & ~F.isnan("amount"))
    message = F.concat(F.lit("Large transaction detected: client "),
                       F.coalesce(F.col("client_id"), F.lit("null")),
                       F.lit(" - amount "), plain_amount(F.col("amount")))
    return big.select(*keep, F.col("event_time").alias("alert_time"), F.lit("WARN").alias("level"),
                      message.alias("message"), "client_id", "amount")


def large_sale_points(events: DataFrame, threshold: float = POINT_THRESHOLD,
                      keep: tuple[str, ...] = ("shard", "msg_offset")) -> DataFrame:
    """One metric point per sale strictly above the threshold, valued at the
    amount and tagged with product and client."""
    big = events.where((F.col("amount") > F.lit(threshold)) & ~F.isnan("amount"))
    tags = F.array(F.struct(F.lit("product_id").alias("name"), F.col("product_id").alias("value")),
                   F.struct(F.lit("client_id").alias("name"), F.col("client_id").alias("value")))
    return big.select(*keep, F.lit("large_transaction").alias("metric"),
                      F.col("amount").alias("value"), "event_time", tags.alias("dimensions"))


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """Drop repeated transaction ids from a stream, remembering ids across batches
    and restarts in the checkpointed state. Messages without an id all pass."""
    with_id = events.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"])
    return with_id.unionByName(events.where(F.col("transaction_id").isNull()))
