"""Row filters and predicates. Each is a plain range or equality predicate so
that Catalyst pushes it into the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import as_date, as_timestamp, days_before, months_before


def for_provider(df: DataFrame, provider_id: str, product_owners: DataFrame,
                 product_col: str = "product") -> DataFrame:
    """Keep rows of products owned by ``provider_id``, matched exactly.

    A semi join against the provider's product list: the list is a dimension
    bounded by the catalogue, so the planner broadcasts it by its size.
    """
    owned = (product_owners.where(F.col("provider_id") == F.lit(provider_id))
             .select(F.col("product_id").alias("_owned")))
    return df.join(owned, df[product_col] == owned["_owned"], "left_semi")


def on_day(df: DataFrame, day: dt.date | str | None, time_col: str = "event_time") -> DataFrame:
    """Keep one UTC calendar day as the range [day, next day); ``None`` keeps all."""
    if day is None:
        return df
    start = as_date(day).cast("timestamp")
    end = F.date_add(as_date(day), 1).cast("timestamp")
    return df.where((F.col(time_col) >= start) & (F.col(time_col) < end))


def trailing(df: DataFrame, as_of: dt.date | str, months: int | None = None,
             days: int | None = None, date_col: str = "purchase_date") -> DataFrame:
    """Keep ``date >= as_of - period`` (months clamped to month end, or days);
    inclusive, with no upper bound."""
    if (months is None) == (days is None):
        raise ValueError("give exactly one of months or days")
    start = months_before(as_of, months) if months is not None else days_before(as_of, days)
    return df.where(F.col(date_col) >= start)


def between_ids(df: DataFrame, after_id: int, until_id: int, id_col: str = "purchase_id") -> DataFrame:
    """Rows with ``after_id < id <= until_id``: adjoining polls tile the id line."""
    return df.where((F.col(id_col) > F.lit(after_id)) & (F.col(id_col) <= F.lit(until_id)))


def between_times(df: DataFrame, after: dt.datetime | str, until: dt.datetime | str,
                  time_col: str = "event_time") -> DataFrame:
    """Rows with ``after < t <= until``; null times never qualify."""
    return df.where((F.col(time_col) > as_timestamp(after)) & (F.col(time_col) <= as_timestamp(until)))


def clean_events(events: DataFrame) -> DataFrame:
    """Keep sale events with a positive amount (null and NaN fail) and with a
    provider and a client. Product and time may be null; duplicates stay."""
    amount = F.col("amount")
    positive = (amount > 0) & ~F.isnan(amount)
    return events.where(positive & F.col("provider_id").isNotNull() & F.col("client_id").isNotNull())


def validity(name: str = "client_name", quantity: str = "quantity", amount: str = "amount"):
    """A checkout transaction is valid with a non-empty name, quantity > 0 and
    amount > 0; any null makes it invalid. Names are not trimmed."""
    ok = (F.col(name) != F.lit("")) & (F.col(quantity) > 0) & (F.col(amount) > 0)
    return F.coalesce(ok, F.lit(False))


def validate_transactions(txns: DataFrame) -> DataFrame:
    return txns.withColumn("is_valid", validity())
