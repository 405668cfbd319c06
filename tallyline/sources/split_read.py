"""Parallel reads of a relational store split into ranges of a numeric column.

The ranges tile the whole line: the first is open below and takes nulls, and the
last is open above, so no row is lost or read twice whatever the number of splits.
A database gets one query for each range. A file table cannot skip rows by a column
it is not sorted by, so it is scanned once and then dealt out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_split(table: DataFrame, column: str, splits: int = 16) -> DataFrame:
    """The rows of ``table``, scanned once, in ``splits`` partitions by ranges of ``column``."""
    return table.repartitionByRange(max(1, int(splits)), column)


def range_conditions(column: str, limits: Sequence[int]) -> list[str]:
    """SQL conditions of the ranges between ascending ``limits``; every row meets exactly one."""
    limits = sorted(set(limits))
    if not limits:
        return ["1 = 1"]
    inner = [f"{column} > {a} AND {column} <= {b}" for a, b in zip(limits, limits[1:])]
    return [f"{column} <= {limits[0]} OR {column} IS NULL", *inner, f"{column} > {limits[-1]}"]


def limits_query(table: str, column: str, splits: int) -> str:
    """SQL for the greatest value of each of ``splits`` equally large parts, the last one left out.

    Ids are sparse, so ranges of equal width would hold very different numbers of rows.
    """
    return (f"SELECT MAX(v) AS v FROM (SELECT {column} AS v, NTILE({int(splits)}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) parts WHERE part < {int(splits)} GROUP BY part")


def read_jdbc_split(spark: SparkSession, url: str, table: str, column: str, schema: StructType,
                    splits: int = 16, properties: dict | None = None) -> DataFrame:
    """Read a database table in up to ``splits`` parallel ranges of ``column`` with near-equal row counts.

    The column types are declared through ``customSchema``.
    """
    props = dict(properties or {})
    found = spark.read.jdbc(url, f"({limits_query(table, column, splits)}) limits", properties=props)
    conditions = range_conditions(column, [int(r[0]) for r in found.collect()])  # at most one for each split
    custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return (spark.read.option("customSchema", custom).jdbc(url, table, predicates=conditions, properties=props)
            .select(*schema.fieldNames()))
