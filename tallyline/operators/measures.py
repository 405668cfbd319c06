"""The shared measures: transaction count, total, mean and distinct clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ratio


def count_total(amount: str = "amount") -> list[Column]:
    """txn_count = rows, total_amount = sum of non-null amounts (null if none)."""
    return [F.count(F.lit(1)).alias("txn_count"), F.sum(amount).alias("total_amount")]


def count_total_mean(amount: str = "amount") -> list[Column]:
    """Count, total and mean of non-null amounts (NaN propagates)."""
    return count_total(amount) + [F.avg(amount).alias("avg_amount")]


def standard_metrics(events: DataFrame, by: Sequence[str], amount: str = "amount",
                     client: str = "client_id") -> DataFrame:
    """Count, total, total / count and exact distinct clients for any keys."""
    return (events.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(amount).alias("total_amount"),
                 F.count_distinct(client).alias("unique_clients"))
            .select(*by, "txn_count", "total_amount",
                    ratio(F.col("total_amount"), F.col("txn_count")).alias("avg_amount"),
                    "unique_clients"))
