"""Tables that take many small updates: merged when read, not when written.

Every update adds a folder that holds just the rows it changed. For each key, a reader
takes the row of the newest update. From time to time the newest rows are written
together, and later reads start there. Nothing is ever changed in place, so an update
that is repeated after a failure only replaces its own folder.

Layout: ``changes/version=N`` and ``merged/version=N``, each partitioned as asked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyline.session import folder_names


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.removeprefix("version=")) for name in folder_names(spark, folder) if name.startswith("version=")]


def write_version(rows: DataFrame, table: str, number: int, partition_by: Sequence[str] = (),
                  find_by: str | None = None, part: str = "changes") -> None:
    """Add update ``number``, whose rows have a unique key. Writing a number again replaces it.

    ``find_by`` is the column that readers filter by: files are sorted by it and carry a
    Bloom filter of its values, so a search skips most of them.
    """
    if find_by:
        rows = rows.hint("rebalance", *partition_by) if part == "merged" and partition_by else rows
        rows = rows.sortWithinPartitions(*partition_by, find_by)
    writer = rows.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if find_by:
        writer = writer.option(f"parquet.bloom.filter.enabled#{find_by}", "true")
    writer.parquet(f"{table}/{part}/version={number}")


def read_latest(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str],
                before: int | None = None) -> DataFrame:
    """The newest row of every key, null keys included; with ``before``, as it was before that update.

    Filters on key columns reach the scan. A table without updates is empty.
    """
    usable = lambda part: [v for v in _versions(spark, f"{table}/{part}") if before is None or v < before]
    base, changes = max(usable("merged"), default=-1), usable("changes")
    wanted = [(part, numbers) for part, numbers in (("merged", [base] if base >= 0 else []),
                                                   ("changes", [v for v in changes if v > base])) if numbers]
    stored = spark.createDataFrame([], StructType([*schema.fields, StructField("version", LongType())]))
    for part, numbers in wanted:
        rows = spark.read.schema(stored.schema).option("basePath", f"{table}/{part}").parquet(
            *[f"{table}/{part}/version={v}" for v in numbers])
        stored = stored.unionByName(rows.select(*stored.columns))
    if [part for part, _ in wanted] == ["merged"]:
        return stored.drop("version")
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "version").alias("_row"))
    return newest.select(*keys, "_row.*").select(*schema.fieldNames())


def merge_versions(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str],
                   partition_by: Sequence[str] = (), find_by: str | None = None) -> None:
    """Write the newest rows together, so that reads no longer visit the updates up to now.

    What was merged stays where it is until the owner of the table removes it.
    """
    changes = _versions(spark, f"{table}/changes")
    newest = max(changes, default=-1)
    if newest > max(_versions(spark, f"{table}/merged"), default=-1):
        write_version(read_latest(spark, table, schema, keys), table, newest, partition_by, find_by, part="merged")
