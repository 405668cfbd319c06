"""Client and provider analytics over the purchases fact and the buyers dimension.

Conventions shared by every function here:

* repeated copies of a purchase (same purchase_id) count once: rows with one
  purchase_id are whole copies, so ``distinct_purchases`` is a hash distinct over the
  columns a job needs, after the date filter has reached the scan;
* products and ids are compared exactly, untrimmed;
* totals are exact decimal sums (decimal(28,2)); means are total / count in double;
* facts are aggregated before they meet the buyers dimension, which is valid because
  buyer_id is unique in buyers, and keeps the join input to one row per group even
  when one buyer holds a large share of all purchases.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import as_date, full_name, money_double, ratio
from tallyline.operators.filters import trailing
from tallyline.operators.measures import count_total
from tallyline.operators.ranking import competition_rank
from tallyline.session import work_dir

MAX_TOP_LIMIT = 100


def distinct_purchases(purchases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per purchase: repeated rows are exact copies of one purchase, so a
    hash distinct over purchase_id and the needed ``columns`` removes them. The
    shuffle is keyed by the whole row, which spreads evenly whatever the buyer."""
    keep = ["purchase_id", *[c for c in (columns or purchases.columns) if c != "purchase_id"]]
    return purchases.select(*keep).distinct()


def with_buyer_names(df: DataFrame, buyers: DataFrame, how: str = "inner") -> DataFrame:
    """Attach first and last name by buyer_id."""
    names = buyers.select("buyer_id", "first_name", "last_name")
    return df.join(names, "buyer_id", how)


def buyer_full_names(buyers: DataFrame) -> DataFrame:
    return buyers.select("buyer_id", full_name().alias("full_name"))


def daily_client_report(purchases: DataFrame, buyers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Since the day before ``as_of`` (no upper bound), per product, buyer and day:
    names, number of purchases and total. Buyers without a buyers row drop out."""
    recent = distinct_purchases(trailing(purchases, as_of, days=1))
    grouped = recent.groupBy("product", "buyer_id", "purchase_date").agg(*count_total())
    return (with_buyer_names(grouped, buyers)
            .select("product", "buyer_id", "purchase_date", "first_name", "last_name",
                    "txn_count", "total_amount"))


def daily_client_totals(purchases: DataFrame, as_of: dt.date | str,
                        products: Sequence[str]) -> DataFrame:
    """Since the day before ``as_of``, for the listed products: count and total per
    buyer, product and day, the total rounded half up to cents as a float."""
    recent = distinct_purchases(trailing(purchases, as_of, days=1)
                                .where(F.col("product").isin(*products)))
    return (recent.groupBy("buyer_id", "product", "purchase_date").agg(*count_total())
            .select("buyer_id", "product", "purchase_date", "txn_count",
                    money_double(F.col("total_amount")).alias("total_amount")))


def day_totals(purchases: DataFrame, day: dt.date | str) -> DataFrame:
    """For exactly one day: count and total per buyer and product."""
    one_day = distinct_purchases(purchases.where(F.col("purchase_date") == as_date(day)))
    return one_day.groupBy("buyer_id", "product").agg(*count_total())


def product_transactions(purchases: DataFrame, buyers: DataFrame, product: str,
                         day: dt.date | str | None = None) -> DataFrame:
    """For one product (and day): per buyer id, full name, count and total.
    Grouped by id, so namesakes stay apart."""
    picked = purchases.where(F.col("product") == F.lit(product))
    if day is not None:
        picked = picked.where(F.col("purchase_date") == as_date(day))
    grouped = distinct_purchases(picked).groupBy("buyer_id").agg(*count_total())
    return (with_buyer_names(grouped, buyers)
            .select("buyer_id", full_name().alias("full_name"), "txn_count", "total_amount"))


def average_ticket(purchases: DataFrame, as_of: dt.date | str | None = None,
                   months: int = 12) -> DataFrame:
    """One row: number of purchases with an amount over the period and their mean.
    With no purchases: count 0 and a null mean. ``as_of=None`` takes all history."""
    picked = purchases if as_of is None else trailing(purchases, as_of, months=months)
    valued = distinct_purchases(picked, ["amount"]).where(F.col("amount").isNotNull())
    return valued.agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("_total")) \
        .select("txn_count", ratio(F.col("_total"), F.col("txn_count")).alias("avg_amount"))


def client_average_ticket(purchases: DataFrame, buyers: DataFrame, as_of: dt.date | str,
                          months: int = 12) -> DataFrame:
    """Per buyer over the period: names and mean purchase amount."""
    valued = distinct_purchases(trailing(purchases, as_of, months=months)) \
        .where(F.col("amount").isNotNull())
    means = valued.groupBy("buyer_id").agg(*count_total()) \
        .select("buyer_id", ratio(F.col("total_amount"), F.col("txn_count")).alias("avg_amount"))
    return with_buyer_names(means, buyers).select("buyer_id", "first_name", "last_name", "avg_amount")


def buyer_totals(purchases: DataFrame) -> DataFrame:
    """All-time total per buyer_id over distinct purchases."""
    return (distinct_purchases(purchases, ["buyer_id", "amount"])
            .groupBy("buyer_id").agg(F.sum("amount").alias("total_amount")))


def client_totals(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Full name and all-time total per buyer id; namesakes stay apart."""
    return (with_buyer_names(buyer_totals(purchases), buyers)
            .select("buyer_id", full_name().alias("full_name"), "total_amount"))


def monthly_average(purchases: DataFrame) -> DataFrame:
    """Mean single purchase per calendar month, in month order."""
    valued = distinct_purchases(purchases, ["purchase_date", "amount"]).where(F.col("amount").isNotNull())
    return (valued.groupBy(F.trunc("purchase_date", "month").alias("month")).agg(*count_total())
            .select("month", "txn_count",
                    ratio(F.col("total_amount"), F.col("txn_count")).alias("avg_amount"))
            .orderBy("month"))


def clients_above_average(purchases: DataFrame, buyers: DataFrame,
                          baseline: str = "sale") -> DataFrame:
    """Buyers whose all-time total is strictly above a baseline: the mean single
    purchase (``"sale"``, over all purchases) or the mean buyer total
    (``"client"``, over buyers with a buyers row). Purchases are read once: the buyers'
    sums, one row each, are checkpointed, and both the totals and the mean come from them."""
    work_dir(purchases.sparkSession)
    sums = (distinct_purchases(purchases, ["buyer_id", "amount"]).groupBy("buyer_id")
            .agg(F.sum("amount").alias("total_amount"), F.count("amount").alias("valued")).checkpoint())
    totals = (with_buyer_names(sums, buyers)
              .select("buyer_id", full_name().alias("full_name"), "total_amount"))
    if baseline == "sale":
        mean = sums.agg((F.sum("total_amount").cast("double") / F.sum("valued")).alias("m"))
    elif baseline == "client":
        mean = totals.agg(F.avg(F.col("total_amount").cast("double")).alias("m"))
    else:
        raise ValueError("baseline is 'sale' or 'client'")
    return totals.where(F.col("total_amount").cast("double") > mean.scalar())


def client_metrics(purchases: DataFrame, buyer_id: int, product: str | None = None,
                   day: dt.date | str | None = None) -> DataFrame:
    """Count and total of one buyer's purchases, optionally for one product and day."""
    picked = purchases.where(F.col("buyer_id") == F.lit(buyer_id))
    if product is not None:
        picked = picked.where(F.col("product") == F.lit(product))
    if day is not None:
        picked = picked.where(F.col("purchase_date") == as_date(day))
    return distinct_purchases(picked).groupBy("buyer_id").agg(*count_total())


def product_metrics(purchases: DataFrame, product: str, day: dt.date | str | None = None) -> DataFrame:
    """Count and total of one product's purchases, optionally for one day."""
    picked = purchases.where(F.col("product") == F.lit(product))
    if day is not None:
        picked = picked.where(F.col("purchase_date") == as_date(day))
    return distinct_purchases(picked).groupBy("product").agg(*count_total())


def _period_totals(purchases: DataFrame, buyers: DataFrame, as_of, months: int) -> DataFrame:
    grouped = distinct_purchases(trailing(purchases, as_of, months=months), ["buyer_id", "amount"]) \
        .groupBy("buyer_id").agg(F.sum("amount").alias("total_amount"))
    return with_buyer_names(grouped, buyers).select(
        "buyer_id", full_name().alias("full_name"), "total_amount")


def top_clients(purchases: DataFrame, buyers: DataFrame, as_of: dt.date | str,
                months: int = 6, limit: int = 5) -> DataFrame:
    """The ``limit`` (1..100) buyers with the highest totals over the period, best
    first; ties go to the lower buyer id; null totals last. A top-k sort."""
    if isinstance(limit, bool) or not isinstance(limit, int) or not 1 <= limit <= MAX_TOP_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_TOP_LIMIT}")
    totals = _period_totals(purchases, buyers, as_of, months)
    return totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("buyer_id")).limit(limit)


def client_ranking(purchases: DataFrame, buyers: DataFrame, as_of: dt.date | str,
                   months: int = 12, buckets: int | None = None) -> DataFrame:
    """Every buying buyer with full name, period total and competition rank
    (1 + buyers with a strictly greater total; null totals rank last)."""
    work_dir(purchases.sparkSession)
    # One row per buyer, read three times by the ranking: checkpointed once to the
    # shared checkpoint folder instead of re-aggregating the fact each time.
    totals = _period_totals(purchases, buyers, as_of, months).checkpoint()
    ranked = competition_rank(totals, "total_amount", "sales_rank", buckets)
    return ranked.select("buyer_id", "full_name", "total_amount", "sales_rank")


def batch_totals(txns: DataFrame) -> DataFrame:
    """One row: rows, total amount and total quantity; zeros, never null."""
    return txns.agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("total_amount"),
        F.coalesce(F.sum("quantity"), F.lit(0).cast("bigint")).alias("total_quantity"))


def totals_by_name(txns: DataFrame) -> DataFrame:
    """Total per client name compared exactly, so namesakes merge."""
    return txns.groupBy("client_name").agg(F.sum("amount").alias("total_amount"))
