"""Provider-facing daily exports over purchases: every provider in one job, each
provider seeing only the products it owns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import as_date
from tallyline.operators.measures import count_total
from tallyline.operators.purchases import daily_client_report, distinct_purchases, with_buyer_names
from tallyline.operators.filters import on_day, trailing

EXPORT_COLUMNS = ("provider_id", "product", "buyer_id", "purchase_date", "first_name",
                  "last_name", "txn_count", "total_amount", "run_date")
REPORT_ROW_FIELDS = ("product", "buyer_id", "purchase_date", "first_name", "last_name",
                     "txn_count", "total_amount")


def with_owner(df: DataFrame, product_owners: DataFrame, product_col: str = "product") -> DataFrame:
    """Attach the owning provider; rows of unowned or null products drop out.
    The owners table is a catalogue-sized dimension, joined by its size."""
    owners = product_owners.select(F.col("product_id").alias("_owned"), "provider_id")
    return df.join(owners, df[product_col] == owners["_owned"], "inner").drop("_owned")


def daily_export_rows(purchases: DataFrame, buyers: DataFrame, product_owners: DataFrame,
                      as_of: dt.date | str) -> DataFrame:
    """The daily client report split by owning provider, stamped with the run date
    (kept apart from the purchase date)."""
    report = daily_client_report(purchases, buyers, as_of)
    return (with_owner(report, product_owners)
            .withColumn("run_date", as_date(as_of))
            .select(*EXPORT_COLUMNS))


def provider_reports(export_rows: DataFrame, shards: int = 1) -> DataFrame:
    """Nest each provider's export rows for a run date into one report, rows sorted
    by product, buyer and purchase date.

    A report is one row per provider and day, so its size is that provider's rows
    for the day. ``shards > 1`` splits each report into that many documents by a
    hash of the buyer (column ``shard``), for providers too large for one document.
    """
    row = F.struct(*[F.col(c) for c in REPORT_ROW_FIELDS])
    keys = ["provider_id", "run_date"]
    if shards > 1:
        export_rows = export_rows.withColumn("shard", F.pmod(F.xxhash64("buyer_id"), F.lit(shards)))
        keys.append("shard")
    return (export_rows.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(row)).alias("report_rows"))
            .select(*keys, F.size("report_rows").cast("bigint").alias("row_count"), "report_rows"))


def backfill_rows(purchases: DataFrame, product_owners: DataFrame, first_day: dt.date | str,
                  last_day: dt.date | str) -> DataFrame:
    """The exact-day provider export for every day of a range at once: grouping by
    the purchase date as the run date gives each day's rows in one pass."""
    ranged = purchases.where((F.col("purchase_date") >= as_date(first_day))
                             & (F.col("purchase_date") <= as_date(last_day)))
    owned = with_owner(distinct_purchases(ranged), product_owners)
    return (owned.groupBy(F.col("purchase_date").alias("run_date"), "provider_id", "buyer_id", "product")
            .agg(*count_total()))


def export_reconciliation(export_rows: DataFrame, purchases: DataFrame, buyers: DataFrame,
                          product_owners: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per provider: exported counts and totals against the source purchases of its
    products (distinct, since the day before ``as_of``, with a buyers row)."""
    providers = product_owners.select("provider_id").distinct()
    exported = (export_rows.groupBy("provider_id")
                .agg(F.sum("txn_count").alias("export_txns"), F.sum("total_amount").alias("export_total")))
    source = with_owner(distinct_purchases(trailing(purchases, as_of, days=1)), product_owners)
    source = source.join(buyers.select("buyer_id"), "buyer_id", "left_semi")
    sourced = (source.groupBy("provider_id")
               .agg(F.count(F.lit(1)).alias("source_txns"), F.sum("amount").alias("source_total")))
    zero = F.lit(0).cast("decimal(28,2)")
    out = (providers.join(exported, "provider_id", "left").join(sourced, "provider_id", "left")
           .select("provider_id",
                   F.coalesce("export_txns", F.lit(0)).cast("bigint").alias("export_txns"),
                   F.coalesce(F.col("export_total").cast("decimal(28,2)"), zero).alias("export_total"),
                   F.coalesce("source_txns", F.lit(0)).cast("bigint").alias("source_txns"),
                   F.coalesce(F.col("source_total").cast("decimal(28,2)"), zero).alias("source_total")))
    return out.withColumn("balanced", (F.col("export_txns") == F.col("source_txns"))
                          & (F.col("export_total") == F.col("source_total")))


def restated_rows(purchases: DataFrame, repaired: DataFrame, buyers: DataFrame, product_owners: DataFrame) -> DataFrame:
    """The export rows, before and after a repair, of every provider and day that it touches.

    ``purchases`` are those stored, ``repaired`` the ones among them that had no owned product
    and have one now. Only days and providers with a repaired purchase of a known buyer are
    aggregated. ``txn_count`` and ``total_amount`` are the new values; ``old_txns`` is 0 where
    the row is new.
    """
    columns = ["provider_id", "product", "buyer_id", "purchase_date", "amount"]
    new = repaired.join(buyers.select("buyer_id"), "buyer_id", "left_semi").select(*columns, F.lit(True).alias("new"))
    touched = new.select("provider_id", "purchase_date").distinct()
    kept = (with_owner(distinct_purchases(purchases), product_owners).join(touched, ["provider_id", "purchase_date"], "left_semi")
            .select(*columns, F.lit(False).alias("new")))
    old = ~F.col("new")
    rows = kept.unionByName(new).groupBy(*columns[:-1]).agg(
        *count_total(), F.count_if(old).alias("old_txns"), F.sum(F.when(old, F.col("amount"))).alias("old_total"))
    return with_buyer_names(rows, buyers)


def live_and_stored_metrics(store_sales: DataFrame, accepted: DataFrame, buyers: DataFrame, product_owners: DataFrame,
                            today: dt.date | str) -> tuple[DataFrame, DataFrame]:
    """Sales per provider, buyer and day: closed days from the store, and ``today`` from the live feed.

    ``accepted`` holds the typed messages that the live watermark let through. Both sides are
    summed before they meet the buyers.
    """
    total = F.round(F.sum("amount").cast("double"), 2).alias("total_amount")
    columns = ["provider_id", "buyer_id", "day", "txn_count", "total_amount"]
    closed = distinct_purchases(store_sales.where(F.col("purchase_date") < as_date(today)), ["buyer_id", "product", "purchase_date", "amount"])
    stored = (with_owner(closed, product_owners).groupBy("provider_id", "buyer_id", F.col("purchase_date").alias("day"))
              .agg(F.count("*").alias("txn_count"), total).join(buyers.select("buyer_id"), "buyer_id", "left_semi"))
    messages = (on_day(accepted, today).drop("provider_id")
                .select("product_id", F.trim("client_id").alias("client"), F.when(~F.isnan("amount"), F.col("amount")).alias("amount")))
    known = buyers.select("buyer_id", F.col("buyer_id").cast("string").alias("client"))
    live = (with_owner(messages, product_owners.select("product_id", "provider_id"), "product_id").groupBy("provider_id", "client")
            .agg(F.count("*").alias("txn_count"), total).join(known, "client").withColumn("day", as_date(today)))
    return stored.select(*columns), live.select(*columns)
