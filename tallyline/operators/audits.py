"""Audits that find sales in the wrong place: booked under a foreign provider, left
out of every export, or never seen by the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.feed import first_with_id
from tallyline.operators.providers import with_owner
from tallyline.operators.purchases import distinct_purchases


def foreign_bookings(events: DataFrame, product_owners: DataFrame) -> DataFrame:
    """Per provider and product that the provider does not own: the owner if there is
    one, and the events' count, total and first and last time. Events are summed
    before the owners are joined."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    booked = (events.where("provider_id IS NOT NULL AND product_id IS NOT NULL").groupBy("provider_id", "product_id")
              .agg(F.count("*").alias("event_count"), F.sum(amount).alias("total_amount"),
                   F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")))
    owners = product_owners.select("product_id", F.col("provider_id").alias("owner_id"))
    return (booked.join(owners, "product_id", "left").where("owner_id IS NULL OR owner_id <> provider_id")
            .select("provider_id", "product_id", "owner_id", "event_count", "total_amount", "first_time", "last_time"))


def unexported_purchases(purchases: DataFrame, product_owners: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each purchase without an owned product or a known buyer, with the first reason
    that applies and, where one can be told, the product that was meant and its owner.
    Products are compared again without outer spaces and case to find misspellings."""
    plain = lambda c: F.lower(F.trim(c))
    owned = product_owners.select(F.col("product_id").alias("owned"), F.col("provider_id").alias("owned_by"))
    meant = (owned.groupBy(plain(F.col("owned")).alias("plain"))
             .agg(F.min(F.struct("owned", "owned_by")).alias("meant")))
    known = buyers.select(F.col("buyer_id").alias("known_buyer")).distinct()
    rows = distinct_purchases(purchases, ["product", "buyer_id", "purchase_date", "amount"])
    rows = (rows.join(owned, F.col("product") == F.col("owned"), "left")
            .join(meant, plain(F.col("product")) == F.col("plain"), "left")
            .join(known, F.col("buyer_id") == F.col("known_buyer"), "left"))
    reason = (F.when(F.col("product").isNull(), "no_product")
              .when(F.col("owned").isNull() & F.col("meant").isNotNull(), "misspelled_product")
              .when(F.col("owned").isNull(), "unowned_product")
              .when(F.col("known_buyer").isNull(), "unknown_buyer"))
    likely = F.when(F.col("owned").isNotNull(), F.struct("owned", "owned_by")).otherwise(F.col("meant"))
    return (rows.withColumn("reason", reason).where("reason IS NOT NULL")
            .select("purchase_id", "reason", likely["owned_by"].alias("provider_id"), likely["owned"].alias("likely_product"),
                    "product", "buyer_id", "purchase_date", "amount"))


def missed_sales(store_sales: DataFrame, feed: DataFrame, product_owners: DataFrame) -> DataFrame:
    """Sales whose transaction_id no message carries, each once, with the product's owner."""
    received = feed.where("transaction_id IS NOT NULL").select("transaction_id").distinct()
    owners = product_owners.select(F.col("product_id").alias("product"), "provider_id")
    sales = distinct_purchases(store_sales, ["transaction_id", "buyer_id", "product", "purchase_date", "amount"])
    return (sales.join(received, "transaction_id", "left_anti").join(owners, "product", "left")
            .select("purchase_id", "transaction_id", "provider_id", "buyer_id", "product", "purchase_date", "amount"))


def counters_vs_export(accepted: DataFrame, store_sales: DataFrame, buyers: DataFrame, product_owners: DataFrame) -> DataFrame:
    """Per provider and day: what the live counters took in against what the batch export gives.

    ``accepted`` holds the typed messages that the live watermark let through. Exported are
    the store's sales, each once, of buyers in the client table. Both sides are summed by
    product and day before the owners are joined.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    live = (accepted.groupBy(F.col("product_id").alias("product"), F.to_date("event_time").alias("day"))
            .agg(F.count("*").alias("live_txns"), F.sum(amount).alias("live_total")))
    sales = distinct_purchases(store_sales, ["buyer_id", "product", "purchase_date", "amount"])
    exported = (sales.join(buyers.select("buyer_id"), "buyer_id", "left_semi").groupBy("product", F.col("purchase_date").alias("day"))
                .agg(F.count("*").alias("export_txns"), F.sum("amount").alias("export_total")))
    sides = with_owner(live.unionByName(exported, allowMissingColumns=True), product_owners)
    none = F.lit(0)
    both = sides.groupBy("provider_id", "day").agg(
        F.coalesce(F.sum("live_txns"), none).alias("live_txns"), F.coalesce(F.sum("export_txns"), none).alias("export_txns"),
        F.coalesce(F.sum("live_total"), F.lit(0.0)).alias("live_total"),
        F.coalesce(F.sum("export_total"), none).cast("decimal(28,2)").alias("export_total"))
    return both.select(
        "provider_id", "day", "live_txns", "export_txns", (F.col("export_txns") - F.col("live_txns")).alias("missing_txns"),
        "live_total", "export_total", F.round(F.col("export_total").cast("double") - F.col("live_total"), 2).alias("missing_total"))


def corrected_sales(feed: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Live sales that the store has since voided, or holds with another amount.

    The first message of a transaction counts, so later redeliveries change nothing. The
    store's amount is the sum over the transaction's purchases; both are compared in cents.
    """
    live = first_with_id(feed).withColumn("live_amount", F.when(~F.isnan("amount"), F.col("amount")))
    stored = (distinct_purchases(store_sales, ["transaction_id", "amount"]).groupBy("transaction_id")
              .agg(F.sum("amount").cast("decimal(28,2)").alias("store_amount"), F.lit(True).alias("in_store")))
    same = F.round("live_amount", 2).eqNullSafe(F.col("store_amount").cast("double"))
    change = F.when(F.col("in_store").isNull(), "voided").when(~same, "amount")
    return (live.join(stored, "transaction_id", "left").withColumn("change", change).where("change IS NOT NULL")
            .select("transaction_id", "change", "provider_id", "product_id", "client_id", "event_time", "live_amount", "store_amount"))
