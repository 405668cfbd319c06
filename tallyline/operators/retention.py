"""How many of a provider's clients come back in the months after their first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import ratio
from tallyline.operators.providers import with_owner
from tallyline.operators.purchases import distinct_purchases


def months_between(later: Column, earlier: Column) -> Column:
    """Whole months from one first day of a month to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def client_retention(purchases: DataFrame, product_owners: DataFrame) -> DataFrame:
    """Per provider, month of first purchase and month since: the clients who bought again.

    Every cohort has a row for each month up to the latest one with an owned purchase, also
    where nobody bought. Purchases collapse to one row per client and month first, so the
    window over a client holds at most one row for each month.
    """
    month = F.trunc("purchase_date", "month")
    # Repeated purchase rows don't change the latest month, so this reads two columns and shuffles nothing.
    latest = with_owner(purchases.select("product", "purchase_date"), product_owners).select(F.max(month)).scalar()
    bought = with_owner(distinct_purchases(purchases, ["buyer_id", "product", "purchase_date"]), product_owners)
    months = bought.groupBy("provider_id", "buyer_id", month.alias("month")).agg(F.count("*").alias("txns"))
    started = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("provider_id", "buyer_id")))
    active = (started.groupBy("provider_id", "cohort_month", months_between(F.col("month"), F.col("cohort_month")).alias("months_since"))
              .agg(F.count("*").alias("active_clients"), F.sum("txns").alias("txn_count")))
    cohorts = active.where("months_since = 0").select("provider_id", "cohort_month", F.col("active_clients").alias("cohort_clients"))
    grid = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), months_between(latest, F.col("cohort_month")))))
    filled = grid.join(active, ["provider_id", "cohort_month", "months_since"], "left").fillna(0, ["active_clients", "txn_count"])
    return filled.select("provider_id", "cohort_month", "months_since", "cohort_clients", "active_clients", "txn_count",
                         ratio(F.col("active_clients"), F.col("cohort_clients")).alias("retention"))
