"""Live aggregates whose tables do not depend on when the stream was stopped.

The watermark moves once per arrival minute: it is the largest event time of all earlier
minutes less the allowed lateness, and a message is late when its window ended by then.
A micro-batch may hold part of a minute or thousands of them. So each batch is first
summed by arrival minute, window and keys; the watermarks follow from this small result
and from what the batch before stored: its last arrival minute, the largest event times,
and the windows still open. Every batch stores that state under its own number, and a
batch that is replayed after a failure starts from the same state again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.columns import metric_key
from tallyline.schemas import table_schema
from tallyline.session import delete_own_folder, path_exists
from tallyline.sinks.versioned import merge_versions, read_latest, write_version
from tallyline.sources.feed import parse_sale_messages

COUNTER_KEYS = ("client_id", "product_id", "event_date")
COUNTERS_PER_MERGE = 60
_PROGRESS = "minute long, before long, latest long"


@dataclass(frozen=True)
class Progress:
    """The last arrival minute, and the largest event time before it and with it (microseconds)."""

    minute: int | None = None
    before: int | None = None
    latest: int | None = None


@dataclass(frozen=True)
class MinuteTable:
    """A table of closed one-minute windows: what it groups by and which columns it has."""

    keys: tuple[str, ...]
    columns: tuple[Column, ...]


def _window_columns(*names: str) -> tuple[Column, ...]:
    known = {"window_end": F.col("window_start") + F.expr("INTERVAL 1 minute"),
             "avg_amount": F.col("total_amount") / F.when(F.col("amounts") > 0, F.col("amounts")),
             "metric_key": metric_key(F.col("client_id"), F.col("product_id"), F.col("window_start"))}
    return tuple(known.get(n, F.col(n)).alias(n) for n in names)


def provider_minutes() -> MinuteTable:
    """Count, total and mean per provider and product."""
    return MinuteTable(("provider_id", "product_id"), _window_columns(
        "window_start", "window_end", "provider_id", "product_id", "txn_count", "total_amount", "avg_amount"))


def client_minutes() -> MinuteTable:
    """Count and total per client and product, with the serving key."""
    return MinuteTable(("client_id", "product_id"), _window_columns(
        "metric_key", "client_id", "product_id", "window_start", "txn_count", "total_amount"))


def throughput_minutes(max_count: int = 1000) -> MinuteTable:
    """Count and total over all sales, flagged above ``max_count``."""
    return MinuteTable((), (*_window_columns("window_start", "window_end", "txn_count", "total_amount"),
                            (F.col("txn_count") > max_count).alias("over_limit")))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _read_progress(spark: SparkSession, state: str, number: int) -> Progress:
    path = f"{state}/progress/batch={number - 1}"
    if number == 0 or not path_exists(spark, path):
        return Progress()
    row = spark.read.schema(_PROGRESS).parquet(path).first()
    return Progress(row["minute"], row["before"], row["latest"])


def accepted_sums(batch: DataFrame, progress: Progress, unit: str, keys: Sequence[str], lateness: str,
                  scratch: str) -> tuple[DataFrame, Progress]:
    """The batch's timely messages summed by window and ``keys``, and the progress after it.

    Messages without an event time are ignored. One from an earlier arrival minute than the
    stored progress counts as one of that minute.
    """
    minute = F.greatest(F.unix_micros(F.date_trunc("minute", "arrival_time")), F.lit(progress.minute).cast("long"))
    arrived = _written(
        batch.where("event_time IS NOT NULL")
        .groupBy(minute.alias("minute"), F.date_trunc(unit, "event_time").alias("window_start"), *keys)
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_amount"), F.count("amount").alias("amounts"),
             F.max("event_time").alias("last_event_time")), scratch)
    # One row for each arrival minute of the batch.
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    stored = F.when(F.col("minute") > progress.minute, progress.latest).otherwise(progress.before) if progress.minute else F.lit(None)
    marks = (arrived.groupBy("minute").agg(F.max(F.unix_micros("last_event_time")).alias("latest"))
             .select("minute", "latest", F.greatest(F.max("latest").over(earlier), stored.cast("long")).alias("before")))
    after = marks.agg(F.max("minute"), F.max_by("before", "minute"), F.greatest(F.max("latest"), F.lit(progress.latest).cast("long"))).first()
    ends = F.col("window_start") + F.expr(f"INTERVAL 1 {unit}") + F.expr(f"INTERVAL {lateness}")
    timely = arrived.join(marks.select("minute", "before"), "minute").where(
        F.col("before").isNull() | (F.unix_micros(ends) > F.col("before")))
    return timely.drop("minute", "before"), Progress(*after) if after[0] is not None else progress


def _summed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("txn_count", "total_amount", "amounts")], F.max("last_event_time").alias("last_event_time"))


def store_minutes(batch: DataFrame, number: int, kind: MinuteTable, table: str, state: str, lateness: str) -> None:
    """Add the windows that this micro-batch closes to ``table``.

    A window that a complete arrival minute has closed is written once, in the folder of its
    batch. The last arrival minute may go on in the next batch, so windows that it closes
    lie in ``batch=latest``, which each batch replaces.
    """
    spark = batch.sparkSession
    before = _read_progress(spark, state, number)
    new, progress = accepted_sums(batch, before, "minute", kind.keys, lateness, f"{state}/arrived/batch={number}")
    ends = F.unix_micros(F.col("window_start") + F.expr("INTERVAL 1 minute") + F.expr(f"INTERVAL {lateness}"))
    closed_by = lambda time: F.coalesce(ends <= F.lit(time).cast("long"), F.lit(False))
    if before.minute is not None:
        held = spark.read.schema(new.schema).parquet(f"{state}/windows/batch={number - 1}")
        new = new.unionByName(held.where(~closed_by(before.before)))
    windows = _written(_summed(new, ["window_start", *kind.keys]), f"{state}/windows/batch={number}")
    closed = closed_by(progress.before)
    for folder, rows in (("latest", windows.where(~closed & closed_by(progress.latest))), (number, windows.where(closed))):
        rows.select(*kind.columns).coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={folder}")
    _write_progress(spark, progress, state, number)


def _write_progress(spark: SparkSession, progress: Progress, state: str, number: int) -> None:
    row = spark.range(1).select(*[F.lit(getattr(progress, n)).cast("long").alias(n) for n in ("minute", "before", "latest")])
    row.write.mode("overwrite").parquet(f"{state}/progress/batch={number}")


def store_counters(batch: DataFrame, number: int, table: str, state: str, lateness: str) -> None:
    """Bring the daily counters of the clients and products in this micro-batch up to date.

    Only these are written, as absolute values, so a replayed batch changes nothing.
    """
    spark = batch.sparkSession
    schema = table_schema("daily_counters")
    new, progress = accepted_sums(batch, _read_progress(spark, state, number), "day", COUNTER_KEYS[:2], lateness,
                                  f"{state}/arrived/batch={number}")
    new = _summed(new.withColumn("event_date", F.to_date("window_start")), COUNTER_KEYS).drop("amounts")
    days = [r.event_date for r in new.select("event_date").distinct().collect()]  # those still open, so very few
    known = read_latest(spark, table, schema, COUNTER_KEYS, before=number).where(F.col("event_date").isin(days))
    same = [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in COUNTER_KEYS]
    both = new.alias("new").join(known.alias("known"), same, "left")
    total = F.when(F.col("known.total_amount").isNull(), F.col("new.total_amount")).otherwise(
        F.col("known.total_amount") + F.coalesce("new.total_amount", F.lit(0.0)))
    write_version(both.select(
        *[F.col(f"new.{k}") for k in COUNTER_KEYS],
        (F.col("new.txn_count") + F.coalesce("known.txn_count", F.lit(0))).alias("txn_count"), total.alias("total_amount"),
        F.greatest("new.last_event_time", "known.last_event_time").alias("last_event_time")), table, number, ["event_date"], "product_id")
    _write_progress(spark, progress, state, number)
    if number % COUNTERS_PER_MERGE == COUNTERS_PER_MERGE - 1:
        merge_counters(spark, table)


def _start(messages: DataFrame, checkpoint: str, trigger: dict | None,
           store: Callable[[DataFrame, int, str], None]) -> StreamingQuery:
    """Run ``store`` on each micro-batch; its state lies in the checkpoint, beside Spark's own."""
    state = f"{checkpoint}/tables"
    own: set[int] = set()

    def run(batch: DataFrame, number: int) -> None:
        store(batch, number, state)
        own.add(number)
        if number - 2 in own:  # no batch can start from there any more
            for part in ("arrived", "windows", "progress"):
                delete_own_folder(batch.sparkSession, f"{state}/{part}/batch={number - 2}")

    parsed = parse_sale_messages(messages, keep=("shard", "msg_offset", "arrival_time"))
    return (parsed.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(run).start())


def start_minutes(messages: DataFrame, kind: MinuteTable, table: str, checkpoint: str, trigger: dict | None = None,
                  lateness: str = "1 minute") -> StreamingQuery:
    """Feed messages → a table of closed minutes. The table belongs to one checkpoint."""
    return _start(messages, checkpoint, trigger,
                  lambda batch, number, state: store_minutes(batch, number, kind, table, state, lateness))


def start_counters(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                   lateness: str = "1 hour") -> StreamingQuery:
    """Feed messages → daily counters per client and product, read with ``read_counters``."""
    return _start(messages, checkpoint, trigger,
                  lambda batch, number, state: store_counters(batch, number, table, state, lateness))


def read_counters(spark: SparkSession, table: str) -> DataFrame:
    """The daily counters as they are now."""
    return read_latest(spark, table, table_schema("daily_counters"), COUNTER_KEYS)


def merge_counters(spark: SparkSession, table: str) -> None:
    """Write the counters of all updates together, sorted and indexed by product."""
    merge_versions(spark, table, table_schema("daily_counters"), COUNTER_KEYS, ["event_date"], "product_id")
