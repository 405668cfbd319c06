"""Batch analytics over the stored sale feed: first-arrival deduplication,
arrival freshness, fault triage and the minute-versus-day reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import seconds_between
from tallyline.sources.feed import faulty_messages

SALE_FIELDS = ("transaction_id", "provider_id", "product_id", "amount", "client_id", "event_time")
REALTIME_TARGET_SECONDS = 60


def first_arrivals(parsed: DataFrame, keep: tuple[str, ...] = ("shard", "msg_offset")) -> DataFrame:
    """Keep the first arrival, by (arrival_time, shard, msg_offset), of every
    transaction id; messages without an id all stay. Returns ``keep`` and the sale fields.

    The minimum of a struct led by the arrival order is a plain aggregate, so each
    task keeps one candidate per id before the shuffle, even for a hot id."""
    no_id = parsed.where(F.col("transaction_id").isNull())
    cols = [*keep, *SALE_FIELDS]
    return first_with_id(parsed).select(*cols).unionByName(no_id.select(*cols))


def first_with_id(parsed: DataFrame) -> DataFrame:
    """The first arrival of every transaction id; messages without an id drop out."""
    ordered = F.struct("arrival_time", "shard", "msg_offset", *SALE_FIELDS)
    return (parsed.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(F.min(ordered).alias("_first"))
            .select("_first.*"))


def feed_freshness(parsed: DataFrame, target_seconds: int = REALTIME_TARGET_SECONDS) -> DataFrame:
    """Per arrival hour: messages, messages with an event time, those that missed
    the real-time target, and the largest event-to-arrival delay in seconds."""
    delay = seconds_between(F.col("arrival_time"), F.col("event_time"))
    return (parsed.groupBy(F.date_trunc("hour", "arrival_time").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count("event_time").alias("timed"),
                 F.count_if(delay > target_seconds).alias("over_target"),
                 F.max(delay).alias("max_delay_seconds")))


def unparsable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload cannot give a complete typed sale, with the reason."""
    return faulty_messages(messages)


def _close(a, b):
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near | (a == b), F.lit(False))


def minute_day_reconciliation(parsed: DataFrame) -> DataFrame:
    """Per client, product and UTC day: per-minute counts and totals summed over the
    day (side A) against direct daily counters (side B), key by key."""
    timed = parsed.where(F.col("event_time").isNotNull())
    minutes = (timed.groupBy("client_id", "product_id",
                             F.date_trunc("minute", "event_time").alias("_minute"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s")))
    side_a = (minutes.groupBy("client_id", "product_id", F.to_date("_minute").alias("event_date"))
              .agg(F.sum("_n").alias("minute_count"), F.sum("_s").alias("minute_total")))
    side_b = (timed.groupBy("client_id", "product_id", F.to_date("event_time").alias("event_date"))
              .agg(F.count(F.lit(1)).alias("daily_count"), F.sum("amount").alias("daily_total")))
    keys = ["client_id", "product_id", "event_date"]
    a, b = side_a.alias("a"), side_b.alias("b")
    cond = None
    for k in keys:
        part = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = part if cond is None else cond & part
    joined = a.join(b, cond, "full")
    out = joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("a.minute_count"), F.lit(0)).cast("bigint").alias("minute_count"),
        F.coalesce(F.col("b.daily_count"), F.lit(0)).cast("bigint").alias("daily_count"),
        F.col("a.minute_total").alias("minute_total"), F.col("b.daily_total").alias("daily_total"))
    return out.withColumn("matches", (F.col("minute_count") == F.col("daily_count"))
                          & _close(F.col("minute_total"), F.col("daily_total")))


def table_progress(tables: dict[str, DataFrame]) -> DataFrame:
    """Per live table: its rows, the messages they stand for and the latest time in it."""
    def of_table(name: str, table: DataFrame) -> DataFrame:
        count = F.sum("txn_count") if "txn_count" in table.columns else F.count("*")
        time = next((c for c in ("event_time", "window_start", "last_event_time", "alert_time") if c in table.columns), None)
        return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                         F.coalesce(count, F.lit(0)).cast("bigint").alias("message_count"),
                         (F.max(time) if time else F.lit(None).cast("timestamp")).alias("latest_time"))

    return reduce(DataFrame.unionByName, [of_table(name, table) for name, table in tables.items()])
