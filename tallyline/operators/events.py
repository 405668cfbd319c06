"""Analytics over sale events (the landed sale log or parsed feed messages).

Ids are compared exactly and null ids form groups of their own. Daily metrics
and leaderboards run on uncleaned events; the monthly and hourly serving metrics
run on cleaned events (``clean_events``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import calendar_parts, metric_key, metric_key_parts, ratio
from tallyline.operators.filters import clean_events, on_day
from tallyline.operators.measures import count_total_mean, standard_metrics


def with_calendar(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add hour_of_day, day_of_week (Sunday = 1), month and year in UTC."""
    return events.withColumns(calendar_parts(F.col(time_col)))


def daily_metrics(events: DataFrame, day: dt.date | str) -> DataFrame:
    """For one UTC day, per date, provider and client: count, total and mean."""
    return (on_day(events, day)
            .groupBy(F.to_date("event_time").alias("event_date"), "provider_id", "client_id")
            .agg(*count_total_mean()))


def provider_monthly_metrics(events: DataFrame) -> DataFrame:
    """Standard measures per provider, product, year and month of cleaned events."""
    cleaned = clean_events(events).withColumns(
        {"year": F.year("event_time"), "month": F.month("event_time")})
    return standard_metrics(cleaned, ["provider_id", "product_id", "year", "month"])


def hourly_trends(events: DataFrame) -> DataFrame:
    """Mean amount and count of cleaned events per provider, hour and weekday."""
    cleaned = clean_events(events).withColumns(
        {"hour_of_day": F.hour("event_time"), "day_of_week": F.dayofweek("event_time")})
    return (cleaned.groupBy("provider_id", "hour_of_day", "day_of_week")
            .agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("txn_count"))
            .select("provider_id", "hour_of_day", "day_of_week",
                    ratio(F.col("_total"), F.col("txn_count")).alias("avg_amount"), "txn_count"))


def recent_hourly_trends(events: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Hourly trends over the ``days`` UTC days before ``as_of`` (``as_of`` itself
    excluded): the weekly view, where the all-history trends span every week."""
    end = F.lit(as_of).cast("date").cast("timestamp")
    start = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp")
    recent = events.where((F.col("event_time") >= start) & (F.col("event_time") < end))
    return hourly_trends(recent)


def provider_year_summary(monthly: DataFrame, year: int) -> DataFrame:
    """Per provider, over one year of monthly provider-product rows: summed counts
    and totals, the unweighted mean of the monthly means, and the sum of the
    monthly distinct-client counts (client-product-months, not distinct clients)."""
    return (monthly.where(F.col("year") == F.lit(year)).groupBy("provider_id")
            .agg(F.sum("txn_count").alias("txn_count"), F.sum("total_amount").alias("total_amount"),
                 F.avg("avg_amount").alias("mean_of_monthly_avgs"),
                 F.sum("unique_clients").alias("client_product_months")))


def typical_hours(trends: DataFrame) -> DataFrame:
    """Per provider and hour: unweighted means over the weekdays present of the
    hourly mean amount and count; absent weekdays are not zeros."""
    return (trends.groupBy("provider_id", "hour_of_day")
            .agg(F.avg("avg_amount").alias("avg_amount"), F.avg("txn_count").alias("avg_count")))


def day_client_totals(events: DataFrame, day: dt.date | str) -> DataFrame:
    return (on_day(events, day).groupBy("provider_id", "client_id")
            .agg(F.sum("amount").alias("total_amount")))


def provider_leaderboard(events: DataFrame, day: dt.date | str) -> DataFrame:
    """One day's total per provider and client, by provider (nulls last), then total
    descending (NaN first, nulls last), then client."""
    return day_client_totals(events, day).orderBy(
        F.col("provider_id").asc_nulls_last(), F.col("total_amount").desc_nulls_last(),
        F.col("client_id").asc_nulls_last())


def top_clients_per_provider(events: DataFrame, day: dt.date | str, n: int = 10) -> DataFrame:
    """Each provider's ``n`` clients with the highest day total (NaN above every
    number, nulls last, ties by client id with null last). The row-number filter
    sits right on the window, so Spark limits each group before the shuffle."""
    totals = day_client_totals(events, day)
    order = Window.partitionBy("provider_id").orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("client_id").asc_nulls_last())
    return (totals.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
            .select("provider_id", "client_id", "total_amount"))


def metric_keys(events: DataFrame) -> DataFrame:
    return events.select("transaction_id",
                         metric_key(F.col("client_id"), F.col("product_id"), F.col("event_time"))
                         .alias("metric_key"))


def split_metric_keys(keys: DataFrame, key_col: str = "metric_key") -> DataFrame:
    """Split distinct non-null keys into client, product and date."""
    distinct_keys = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    client, product, day = metric_key_parts(F.col(key_col))
    return distinct_keys.select(key_col, client.alias("client_id"), product.alias("product_id"),
                                day.alias("key_date"))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Transaction ids on more than one row: copies, distinct versions (all six
    columns, null equal to null, NaN equal to NaN) and whether values changed.

    Versions are counted by grouping on (id, whole row) first, so a hot id is
    pre-aggregated map-side rather than gathered into one task."""
    cols = ["transaction_id", "provider_id", "product_id", "amount", "client_id", "event_time"]
    versions = (events.where(F.col("transaction_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") > 1)
            .select("transaction_id", "copies", "distinct_versions",
                    (F.col("distinct_versions") > 1).alias("is_correction")))


def approx_distinct_clients(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per provider and UTC day,
    with the exact row count; ``rsd`` is the relative standard deviation."""
    timed = events.where(F.col("provider_id").isNotNull() & F.col("client_id").isNotNull()
                         & F.col("event_time").isNotNull())
    return (timed.groupBy("provider_id", F.to_date("event_time").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct("client_id", rsd).cast("bigint").alias("approx_clients")))


def events_by(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Standard measures of cleaned events for any keys."""
    return standard_metrics(clean_events(events), list(by))


def provider_pages(year_summary: DataFrame, hours: DataFrame, top_clients: DataFrame) -> DataFrame:
    """Each provider's page of the metrics API, put together from its serving tables.

    One row per provider in any of them, null included: the year's count and total, the hour
    with the most sales (the earliest if tied), and the best clients in order.
    """
    totals = year_summary.select("provider_id", "txn_count", "total_amount")
    busiest = (hours.where("hour_of_day IS NOT NULL").groupBy("provider_id")
               .agg(F.max_by("hour_of_day", F.struct("avg_count", -F.col("hour_of_day"))).alias("busiest_hour")))
    order = Window.partitionBy("provider_id").orderBy(F.col("total_amount").desc_nulls_last(), F.col("client_id").asc_nulls_last())
    ranked = top_clients.withColumn("place", F.row_number().over(order))
    best = (ranked.groupBy("provider_id").agg(F.array_sort(F.collect_list(F.struct("place", "client_id"))).alias("best"))
            .select("provider_id", F.col("best")["client_id"].alias("top_clients")))
    known = totals.unionByName(busiest, allowMissingColumns=True).unionByName(best, allowMissingColumns=True).unionByName(
        hours.select("provider_id").distinct(), allowMissingColumns=True)
    columns = ["txn_count", "total_amount", "busiest_hour", "top_clients"]
    return known.groupBy("provider_id").agg(*[F.any_value(c, F.lit(True)).alias(c) for c in columns])
