"""Writers: partitioned exports, whole-table replacement, keyed upserts into
partitioned Parquet tables, compaction, and checkpointed stream appends.

Every writer returns nothing; readers of the written data pass the schema of
the frame they wrote, so nothing is inferred on the way back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyline.session import delete_own_folder, fresh_dir, path_exists


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def _clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns so each folder gets few files.
    A rebalance (not a plain repartition) lets adaptive execution split a folder
    that holds a large share of the rows over several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def export_json(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """JSON lines in one folder per partition value set; a rerun replaces only the
    folders it writes (dynamic partition overwrite)."""
    (_dynamic(_clustered(df, partition_by).write).partitionBy(*partition_by)
     .option("ignoreNullFields", "false").json(path))


def export_run(df: DataFrame, path: str, run_date: str, fmt: str = "json") -> None:
    """One run date's export, in a folder per provider under ``run_date=...``.

    The whole run date is replaced, so a provider that has no rows any more loses
    its folder. Other run dates stay as they are.
    """
    (_clustered(df.drop("run_date"), ["provider_id"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("provider_id")
     .option("ignoreNullFields", "false").format(fmt).save(f"{path}/run_date={run_date}"))


def export_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   replace_all: bool = True) -> None:
    """Parquet partitioned by ``partition_by``. ``replace_all`` replaces the whole
    export; otherwise only the partitions being written."""
    clustered = _clustered(df, partition_by)
    writer = clustered.write.mode("overwrite")
    if not replace_all:
        writer = _dynamic(clustered.write)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_text(df: DataFrame, path: str, partition_by: Sequence[str], text_col: str) -> None:
    """One text line per row in a folder per partition value set, replacing only
    the folders written. Used for one JSON document per provider and day."""
    (_dynamic(df.select(*partition_by, text_col).write).partitionBy(*partition_by)
     .text(path))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole metric or serving table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_catalog_table(spark: SparkSession, df: DataFrame, database: str, name: str,
                          partition_by: Sequence[str] = (), location: str | None = None,
                          path: str | None = None) -> None:
    """Replace a whole table in the session catalog, creating its database if
    missing (at ``location`` when given, else in the warehouse). The table lies in its
    database, or at ``path``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"`{database}`.`{name}`")


def register_table(spark: SparkSession, database: str, name: str, path: str, schema: StructType,
                   partition_by: Sequence[str] = ()) -> None:
    """Give the Parquet table at ``path`` a name in the session catalog, creating the database if missing.

    A name that already stands for a table elsewhere moves to ``path``; that table's files stay.
    """
    full = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} keeps its own files; choose another name")
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema it was written with, in that column order.
    A table that no stream or job has written to yet is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    frame = spark.read.schema(schema).format(fmt).load(path)
    return frame.select(*schema.fieldNames())


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return cond


def upsert_table(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                 partition_by: Sequence[str]) -> None:
    """Merge ``updates`` into a Parquet table partitioned by ``partition_by``.

    Rows with the same key (null-safe) are replaced, other rows are kept. The updates
    are computed once and staged. The values of their first partition column, a short
    list such as dates, then limit the read of the table to the partitions they touch.
    The merged rows are staged as well, so the table is never read and overwritten by
    one job. The partition columns must be part of the key. One writer at a time.
    """
    if not set(partition_by) <= set(keys):
        raise ValueError("partition columns must be part of the key")
    columns = updates.columns
    new = fresh_dir(spark, "staging")
    updates.write.parquet(new)
    updates = read_back(spark, new, updates.schema)
    merged = updates
    if path_exists(spark, path):
        first = F.col(partition_by[0])
        values = [row[0] for row in updates.select(first).distinct().collect()]
        known = [v for v in values if v is not None]
        in_touched = first.isin(known) if len(known) == len(values) else first.isin(known) | first.isNull()
        existing = read_back(spark, path, updates.schema).where(in_touched)
        touched = updates.select(*partition_by).distinct()
        current = existing.join(touched, _same_keys(existing, touched, partition_by), "left_semi")
        kept = current.join(updates, _same_keys(current, updates, keys), "left_anti")
        merged = kept.select(*columns).unionByName(updates)
    staging = fresh_dir(spark, "staging")
    merged.write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    staged = read_back(spark, staging, updates.schema)
    _dynamic(_clustered(staged, partition_by).write).partitionBy(*partition_by).parquet(path)
    delete_own_folder(spark, staging)
    delete_own_folder(spark, new)


def upsert_small_table(spark: SparkSession, updates: DataFrame, path: str, key: str,
                       newer: Sequence[str]) -> None:
    """Upsert into an unpartitioned table with one row per ``key`` (such as a job
    ledger): for each key the row with the greatest ``newer`` tuple wins, and an update
    wins a tie. Replaying older or equal rows changes nothing."""
    columns = updates.columns
    combined = updates.select(*columns, F.lit(True).alias("_update"))
    if path_exists(spark, path):
        combined = read_back(spark, path, updates.schema).withColumn("_update", F.lit(False)).unionByName(combined)
    order = F.struct(*[F.col(c) for c in newer], F.col("_update"))
    latest = (combined.groupBy(key)
              .agg(F.max_by(F.struct(*columns), order).alias("row"))
              .select("row.*"))
    staging = fresh_dir(spark, "staging")
    latest.write.mode("overwrite").parquet(staging)
    read_back(spark, staging, updates.schema).write.mode("overwrite").parquet(path)
    delete_own_folder(spark, staging)


def store_notifications(spark: SparkSession, about: DataFrame, subject: str, sent_at: str, path: str) -> None:
    """Store one notification for each row of ``about``, for a mailer to pick up.

    ``subject`` names the column that tells the rows apart, ``sent_at`` the one with their time.
    The message is the row as JSON. A rerun replaces a subject's notification by one as new or newer.
    """
    message = F.to_json(F.struct(*about.columns), {"ignoreNullFields": "false"})
    notes = about.select(F.col(subject).cast("string").alias("subject"), F.col(sent_at).alias("sent_at"), message.alias("message"))
    upsert_small_table(spark, notes, path, "subject", ["sent_at"])


def _in_blocks(df: DataFrame, rows_per_block: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Deal the rows out so that each task holds one block: ``rows_per_block`` rows of one
    partition, or what is left of it.

    A row's number in its partition is its place among the partition's rows in its scan task,
    plus the rows that earlier tasks hold. Both need only one count for each task and partition.
    """
    task = F.spark_partition_id()
    counts = df.groupBy(task.alias("_task"), F.struct(F.lit(0), *partition_by).alias("_part")).agg(F.count("*").alias("_rows"))
    until_here = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda over, of="_rows": F.coalesce(F.sum(of).over(over), F.lit(0))
    counts = counts.select(
        "_task", "_part", sums(until_here.partitionBy("_part").orderBy("_task")).alias("_earlier"),
        sums(until_here.partitionBy("_task").orderBy("_part")).alias("_first"), F.sum("_rows").over(Window.partitionBy("_part")).alias("_all"))
    blocks = counts.select("_part", F.ceil(F.col("_all") / rows_per_block).alias("_blocks")).distinct()
    total = blocks.agg(F.sum("_blocks")).first()[0]
    if not total:
        return df.coalesce(1)
    blocks = blocks.select("_part", sums(until_here.orderBy("_part"), "_blocks").alias("_base"))  # one row for each partition
    # Sorting each task's rows by partition puts the rows of one partition side by side.
    rows = df.sortWithinPartitions(*partition_by) if partition_by else df
    rows = rows.select("*", task.alias("_task"), F.struct(F.lit(0), *partition_by).alias("_part"),
                       F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"))
    number = F.col("_place") - F.col("_first") + F.col("_earlier")
    block = (F.col("_base") + F.floor(number / rows_per_block)).cast("int")
    placed = rows.join(counts.join(blocks, "_part"), ["_task", "_part"]).withColumn("_block", block)
    return placed.repartitionById(int(total), F.col("_block")).select(*df.columns)


def compact_table(spark: SparkSession, source: str, target: str, schema: StructType,
                  rows_per_file: int = 1_000_000, partition_by: Sequence[str] = ()) -> None:
    """Rewrite a table of many small files into few large ones at a new location.

    Each partition, or the whole table if it has none, is cut into blocks of
    ``rows_per_file`` rows, one file each. The source is only read.
    """
    writer = _in_blocks(spark.read.schema(schema).parquet(source), rows_per_file, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def append_stream(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  fmt: str = "parquet", partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Checkpointed append of a stream into a file table (exactly once per row).

    ``trigger`` is passed to ``DataStreamWriter.trigger``: the default is one
    micro-batch a minute; ``{"availableNow": True}`` drains what is there and stops.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 minute"})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def publish_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Send a stream of (msg_key, payload) messages to a broker topic, exactly as
    the folder sink stores them. Needs the broker connector on the classpath."""
    out = messages.select(F.col("msg_key").alias("key"), F.col("payload").cast("binary").alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())
