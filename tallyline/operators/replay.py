"""Batch replay of the live stream's event-time watermark.

The live jobs consume the sale feed in one micro-batch per arrival minute. After
each batch the watermark is the largest event time seen so far minus the allowed
lateness, and the next batch drops a message whose window ends at or before that
watermark. Windows are emitted once the final watermark has passed their end.

Replaying that over a stored feed needs no stream: one aggregation gives each
arrival minute's largest event time (a table with one row per minute of the
feed's time span, independent of the message volume); a running maximum over it
gives the watermark left by the previous minute; a join hands that watermark to
every message. The rest is an ordinary distributed aggregation. The streaming
jobs in ``tallyline.streaming.tables`` compute the same rows incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import seconds_between

PRIOR_WATERMARK = "prior_watermark"
FINAL_WATERMARK = "final_watermark"


def _interval(lateness: str) -> Column:
    return F.expr(f"INTERVAL {lateness}")


def with_prior_watermark(messages: DataFrame, lateness: str, arrival: str = "arrival_time",
                         event: str = "event_time", batch: str = "minute") -> DataFrame:
    """Messages with a known event time, each with the watermark in force when its
    arrival-minute batch ran (null for the first batch, which drops nothing) and
    the watermark after the last batch. Both come from one row per arrival minute,
    so the feed is read twice: once for the per-minute maxima, once for the rows.
    ``batch`` is the arrival period of one micro-batch: the live trigger interval."""
    timed = messages.where(F.col(event).isNotNull()).withColumn(
        "_batch", F.date_trunc(batch, F.col(arrival)))
    batches = timed.groupBy("_batch").agg(F.max(event).alias("_batch_max"))
    order = Window.orderBy("_batch")
    marks = batches.select(
        "_batch",
        (F.max("_batch_max").over(order.rowsBetween(Window.unboundedPreceding, -1))
         - _interval(lateness)).alias(PRIOR_WATERMARK),
        (F.max("_batch_max").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
         - _interval(lateness)).alias(FINAL_WATERMARK))
    return timed.join(marks, "_batch").drop("_batch")


def window_start(event: str, unit: str) -> Column:
    return F.date_trunc(unit, F.col(event))


def window_end(event: str, unit: str) -> Column:
    return window_start(event, unit) + F.expr(f"INTERVAL 1 {unit}")


def is_dropped(event: str, unit: str) -> Column:
    """A message is late when its window ends at or before the prior watermark."""
    return F.coalesce(window_end(event, unit) <= F.col(PRIOR_WATERMARK), F.lit(False))


def accepted(messages: DataFrame, lateness: str, unit: str, event: str = "event_time",
             batch: str = "minute") -> DataFrame:
    """Messages the watermark lets through for windows of one ``unit``, carrying
    the final watermark."""
    marked = with_prior_watermark(messages, lateness, event=event, batch=batch)
    return marked.where(~is_dropped(event, unit)).drop(PRIOR_WATERMARK)


def _final() -> Column:
    """The final watermark, constant over all rows, kept through an aggregation."""
    return F.max(FINAL_WATERMARK).alias(FINAL_WATERMARK)


def closed_windows(windows: DataFrame, end_col: str = "window_end") -> DataFrame:
    """Windows whose end is at or before the final watermark: append-mode output."""
    return windows.where(F.col(end_col) <= F.col(FINAL_WATERMARK)).drop(FINAL_WATERMARK)


def minute_provider_metrics(messages: DataFrame, lateness: str = "1 minute",
                            batch: str = "minute") -> DataFrame:
    """Closed one-minute windows per provider and product: count, total, mean."""
    kept = accepted(messages, lateness, "minute", batch=batch)
    windows = (kept.groupBy(window_start("event_time", "minute").alias("window_start"),
                            "provider_id", "product_id")
               .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                    F.avg("amount").alias("avg_amount"), _final())
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 minute")))
    return closed_windows(windows).select(
        "window_start", "window_end", "provider_id", "product_id", "txn_count", "total_amount",
        "avg_amount")


def minute_client_metrics(messages: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Closed one-minute windows per client and product, with the serving key."""
    kept = accepted(messages, lateness, "minute")
    windows = (kept.groupBy(window_start("event_time", "minute").alias("window_start"),
                            "client_id", "product_id")
               .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"), _final())
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 minute")))
    closed = closed_windows(windows)
    key = F.concat(F.col("client_id"), F.lit("#"), F.col("product_id"), F.lit("#"),
                   F.date_format("window_start", "yyyy-MM-dd"))
    return closed.select(key.alias("metric_key"), "client_id", "product_id", "window_start",
                         "txn_count", "total_amount")


def minute_throughput(messages: DataFrame, max_count: int = 1000,
                      lateness: str = "1 minute") -> DataFrame:
    """Closed one-minute windows over all sales, flagged above a volume limit."""
    kept = accepted(messages, lateness, "minute")
    windows = (kept.groupBy(window_start("event_time", "minute").alias("window_start"))
               .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"), _final())
               .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 minute")))
    return closed_windows(windows).select(
        "window_start", "window_end", "txn_count", "total_amount",
        (F.col("txn_count") > F.lit(max_count)).alias("over_limit"))


def running_daily_counters(messages: DataFrame, lateness: str = "1 hour",
                           batch: str = "minute") -> DataFrame:
    """Per client, product and UTC day: count, total and latest event time of the
    accepted messages, open days included (update-mode counters)."""
    kept = accepted(messages, lateness, "day", batch=batch).drop(FINAL_WATERMARK)
    return (kept.groupBy("client_id", "product_id", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                 F.max("event_time").alias("last_event_time")))


def late_messages(messages: DataFrame, lateness: str = "1 minute", unit: str = "minute") -> DataFrame:
    """Per provider and UTC event day: messages the watermark drops and the largest
    delay between event and arrival, in seconds."""
    marked = with_prior_watermark(messages, lateness)
    dropped = marked.where(is_dropped("event_time", unit)).drop(FINAL_WATERMARK)
    return (dropped.groupBy("provider_id", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("dropped_count"),
                 F.max(seconds_between(F.col("arrival_time"), F.col("event_time")))
                 .alias("max_delay_seconds")))


def metric_key_counters(messages: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """The key-value metrics table: one item per ``client#product#day`` key with
    the day's count, total and latest event time, as the daily counters hold them.
    Keys with a null client or product cannot be stored and are left out."""
    counters = running_daily_counters(messages, lateness)
    key = F.concat(F.col("client_id"), F.lit("#"), F.col("product_id"), F.lit("#"),
                   F.date_format("event_date", "yyyy-MM-dd"))
    return (counters.select(key.alias("metric_key"), "txn_count", "total_amount", "last_event_time")
            .where(F.col("metric_key").isNotNull()))
