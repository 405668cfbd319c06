"""Global ranking that does not funnel the whole table through one task.

``rank() OVER (ORDER BY total DESC)`` with no partition runs in one task. Here the
rank of a value is 1 + the number of rows with a strictly greater value, computed
in three distributed steps:

1. Collapse equal values: one row per distinct value with its multiplicity
   (partial aggregation absorbs hot values, so a value shared by a third of all
   rows costs nothing extra).
2. Cut the distinct values into value ranges at approximate quantiles (a handful
   of boundaries reach the driver) and number each value inside its range with a
   window partitioned by range.
3. Add the row counts of all higher ranges, from a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column, boundaries: list[float]) -> Column:
    """Number of boundaries strictly below the value: monotone in the value."""
    below = F.filter(F.lit(boundaries or [0.0]), lambda b: b < value.cast("double"))
    return F.size(below) if boundaries else F.lit(0)


def dense_value_ranks(df: DataFrame, value_col: str, buckets: int | None = None,
                      relative_error: float = 0.001) -> DataFrame:
    """Map each distinct non-null value to its competition rank in descending order.

    Returns (value_col, rank). Null values are left to the caller (they rank
    below every number).
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    distinct_values = (df.where(F.col(value_col).isNotNull())
                       .groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / buckets for i in range(1, buckets)]
    boundaries = []
    if probs:
        qs = distinct_values.select(F.col(value_col).cast("double").alias("_v")) \
            .approxQuantile("_v", probs, relative_error)
        boundaries = sorted({q for q in qs if q is not None})
    tagged = distinct_values.withColumn("_bucket", _bucket(F.col(value_col), boundaries))
    # rows above each bucket: every bucket with a larger index holds larger values
    per_bucket = tagged.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_rows"))
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", F.coalesce(F.sum("_bucket_rows").over(higher), F.lit(0)).alias("_above"))
    inside = (Window.partitionBy("_bucket").orderBy(F.col(value_col).desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.select(value_col, "_bucket",
                          F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_before"))
    ranked = local.join(F.broadcast(offsets), "_bucket")
    return ranked.select(value_col, (F.col("_above") + F.col("_before") + 1).cast("int").alias("rank"))


def competition_rank(df: DataFrame, value_col: str, rank_col: str = "rank",
                     buckets: int | None = None) -> DataFrame:
    """Attach a descending competition rank (ties share a rank and leave a gap;
    nulls rank below every number) to every row of ``df``."""
    ranks = dense_value_ranks(df, value_col, buckets).withColumnRenamed("rank", "_value_rank")
    non_null = df.where(F.col(value_col).isNotNull()).agg(F.count(F.lit(1)).alias("_c"))
    joined = df.join(ranks, df[value_col] == ranks[value_col], "left").drop(ranks[value_col])
    null_rank = (non_null.select((F.col("_c") + 1).cast("int")).scalar())
    return (joined.withColumn(rank_col, F.coalesce(F.col("_value_rank"), null_rank))
            .drop("_value_rank"))
