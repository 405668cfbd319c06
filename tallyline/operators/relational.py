"""Joins of a fact with a dimension, and grouped means with row and group floors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ratio


def join_inner(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Many-to-one equi-join; unmatched rows of both sides vanish."""
    return fact.join(dim, on, "inner")


def join_left(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Keeps every fact row; dimension columns are null where nothing matches."""
    return fact.join(dim, on, "left")


def hot_keys(fact: DataFrame, key: str, fraction: float) -> DataFrame:
    """Non-null keys holding at least ``fraction`` of the fact's rows.

    At most ``1 / fraction`` keys can qualify, so the result has a proven size
    bound and may be broadcast. Counting is a partial aggregation over one column.
    """
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(fraction)).select(key)


def join_split_hot(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   fraction: float = 0.01) -> DataFrame:
    """Many-to-one join that sends the fact rows of hot keys to a broadcast join.

    The dimension must be unique on ``key``. Then its rows for the hot keys number
    at most ``1 / fraction``. Other keys take the ordinary shuffle join. This
    splits a key holding a large share of the fact without relying on adaptive
    skew handling, at the cost of one extra pass over the key column.
    """
    if how not in ("inner", "left"):
        raise ValueError("how is 'inner' or 'left'")
    hot = F.broadcast(hot_keys(fact, key, fraction))
    dim_hot = dim.join(hot, key, "left_semi")
    hot_part = fact.join(hot, key, "left_semi").join(F.broadcast(dim_hot), key, how)
    cold_part = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_part.unionByName(cold_part)


def join_full(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
              dim_key_alias: str) -> DataFrame:
    """Keeps unmatched rows of both sides.

    Written as (fact LEFT JOIN dim) UNION (dim rows with no fact), which gives the
    rows of a full outer join while letting adaptive execution split a hot fact key
    in the left join, something a full outer join cannot do. The anti side only
    needs the distinct fact keys, pre-aggregated before the shuffle.
    """
    dim_keyed = dim.withColumn(dim_key_alias, F.col(dim_key))
    left = fact.join(dim_keyed.drop(dim_key), fact[fact_key] == dim_keyed[dim_key_alias], "left")
    fact_keys = fact.select(F.col(fact_key).alias("_fk")).distinct()
    lonely = dim_keyed.drop(dim_key).join(fact_keys, F.col(dim_key_alias) == F.col("_fk"), "left_anti")
    return left.unionByName(lonely, allowMissingColumns=True)


def _mean(value: str):
    return [F.sum(value).alias("_total"), F.count(value).alias("_n")]


def average_by_dimension(fact: DataFrame, dim: DataFrame, key: str, value: str,
                         out: str = "avg_value") -> DataFrame:
    """Mean of ``value`` per dimension row (aggregated before the join); facts with
    a null or unknown key and dimension rows without facts are left out."""
    means = (fact.where(F.col(key).isNotNull()).groupBy(key).agg(*_mean(value))
             .select(key, ratio(F.col("_total"), F.col("_n")).alias(out)))
    return means.join(dim, key, "inner")


def average_where(df: DataFrame, by: str, value: str, floor, out: str = "avg_value") -> DataFrame:
    """Group mean of only the rows whose value is strictly above ``floor``."""
    return (df.where(F.col(value) > F.lit(floor)).groupBy(by).agg(*_mean(value))
            .select(by, ratio(F.col("_total"), F.col("_n")).alias(out)))


def average_having(df: DataFrame, by: str, value: str, floor, out: str = "avg_value") -> DataFrame:
    """Only the groups whose mean (over non-null values) is strictly above ``floor``."""
    means = (df.where(F.col(value).isNotNull()).groupBy(by).agg(*_mean(value))
             .select(by, ratio(F.col("_total"), F.col("_n")).alias(out)))
    return means.where(F.col(out) > F.lit(float(floor)))
