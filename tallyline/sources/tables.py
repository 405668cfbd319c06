"""Scans of the input tables, each with its declared schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyline.schemas import table_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table under ``root`` with its declared schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


def read_purchases_since(spark: SparkSession, root: str,
                         since: dt.date | str | None) -> DataFrame:
    """Purchases dated on or after ``since``; the range reaches the Parquet scan
    as a pushed filter, so row groups before it are skipped. ``None`` reads all."""
    purchases = read_table(spark, root, "purchases")
    if since is None:
        return purchases
    return purchases.where(F.col("purchase_date") >= F.lit(since).cast("date"))


def read_json_events(spark: SparkSession, path: str) -> DataFrame:
    """Sale events from JSON lines, with a declared schema.

    The JSON field ``timestamp`` gives event_time. Missing fields, and all fields of
    a malformed line, are null.
    """
    columns = table_schema("sale_log")
    schema = StructType([StructField("timestamp" if f.name == "event_time" else f.name, f.dataType) for f in columns])
    events = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    return events.withColumnRenamed("timestamp", "event_time").select(*columns.fieldNames())
