"""First-arrival deduplication of the live sale stream.

Spark's streaming ``dropDuplicates`` keeps whichever copy of an id reaches the
state store first inside a micro-batch. The raw table needs the earliest copy by
(arrival_time, shard, msg_offset). So each micro-batch is reduced to its first
arrivals, and the ids that earlier batches stored are dropped from these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyline.operators.feed import first_arrivals
from tallyline.session import path_exists
from tallyline.sinks.writers import read_back


def store_first_arrivals(batch: DataFrame, table: str, number: int, retention: str | None = None) -> None:
    """Store the messages of one micro-batch whose transaction id was not seen before.

    ``batch`` holds parsed messages with shard, msg_offset and arrival_time; those
    without an id are all stored. Every batch has a folder of its own, so a batch that
    is replayed after a failure replaces what it wrote. With ``retention``, ids that
    arrived longer than that before the batch are not looked up any more.
    """
    spark = batch.sparkSession
    new = first_arrivals(batch, keep=("shard", "msg_offset", "arrival_time"))
    columns = new.columns
    if number > 0 and path_exists(spark, table):
        schema = StructType([*new.schema.fields, StructField("batch", LongType())])
        stored = read_back(spark, table, schema).where(F.col("batch") < number)
        if retention:
            oldest = batch.agg((F.min("arrival_time") - F.expr(f"INTERVAL {retention}")).cast("string")).first()[0]
            stored = stored.where(F.col("arrival_time") >= F.lit(oldest).cast("timestamp"))
        new = new.join(stored.select("transaction_id"), "transaction_id", "left_anti")
    new.select(*columns).write.mode("overwrite").parquet(f"{table}/batch={number}")
