"""The daily batch, restated exports, incidents and the unified metrics: reruns, stored side tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import audits
from tallyline.operators import operations as ops
from tallyline.operators import providers as prov
from tallyline.operators.retention import client_retention
from tallyline.plans import jobs
from tallyline.schemas import ddl_schema, table_schema
from tallyline.session import fresh_dir

FEED = "shard INT, msg_offset BIGINT, arrival_time TIMESTAMP, transaction_id STRING, provider_id STRING, product_id STRING, amount DOUBLE, client_id STRING, event_time TIMESTAMP"
NOON = dt.datetime(2026, 3, 1, 12)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def table(spark, name, rows):
    return spark.createDataFrame(rows, table_schema(name))


def test_daily_batch_twice_changes_nothing(spark, sf001):
    out = fresh_dir(spark, "test-batch")
    first = rows_of(jobs.run_daily_batch(spark, sf001, out=out))
    notes = rows_of(spark.read.parquet(f"{out}/notifications"))
    assert rows_of(jobs.run_daily_batch(spark, sf001, out=out)) == first
    assert rows_of(spark.read.parquet(f"{out}/notifications")) == notes
    providers = jobs._t(spark, sf001, "product_owners").select("provider_id").distinct().count()
    assert len(notes) == providers


def test_earlier_batch_leaves_later_ledger_rows(spark, sf001):
    ledger = jobs.job_ledger_latest(spark, sf001).drop("run_id")
    batch = jobs.run_daily_batch(spark, sf001, run_time="2020-01-01T00:00:00Z")
    assert rows_of(batch.join(ledger, "job_name", "left_semi").select(*ledger.columns)) == rows_of(ledger)


def test_unbalanced_export_fails_alone(spark):
    owners = table(spark, "product_owners", [("A", "1"), ("B", "2"), ("C", "3")])
    buyers = table(spark, "buyers", [(7, "Ada", "L")])
    day = dt.date(2026, 3, 31)
    purchases = table(spark, "purchases", [(1, 7, "A", day, Decimal("5.00")), (2, 7, "B", day, Decimal("6.00"))])
    exported = prov.daily_export_rows(purchases, buyers, owners, day).where("provider_id = '1'")  # provider 2's rows were lost
    runs = ops.export_runs(exported, prov.export_reconciliation(exported, purchases, buyers, owners, day), NOON).collect()
    got = {r.job_name[-1]: (r.status, r.records_processed, r.error_message is None) for r in runs}
    assert got == {"1": ("success", "1", True), "2": ("error", "0", False), "3": ("success", "0", True)}


def test_restated_exports_touch_only_affected_folders(spark, sf001):
    out = fresh_dir(spark, "test-restated")
    changed = jobs.restate_provider_exports(spark, sf001, out).collect()
    folders = {tuple(p.split("=")[-1] for p in f.split("/")[-2:]) for f in glob.glob(f"{out.removeprefix('file:')}/exports/*/*=*")}
    assert changed and folders == {(str(r.purchase_date), r.provider_id) for r in changed}
    exported = spark.read.json(f"{out}/exports").where("txn_count IS NOT NULL").count()
    assert exported >= len(changed)


def test_repairing_the_repaired_gives_nothing(spark, sf001):
    purchases, owners, buyers = (jobs._t(spark, sf001, t) for t in ("purchases", "product_owners", "buyers"))
    meant = (audits.unexported_purchases(purchases, owners, buyers).where("reason = 'misspelled_product'")
             .select("purchase_id", "likely_product"))
    repaired = purchases.join(meant, "purchase_id", "left").withColumn("product", F.coalesce("likely_product", "product")).drop("likely_product")
    assert meant.count() > 0
    assert audits.unexported_purchases(repaired, owners, buyers).where("reason = 'misspelled_product'").count() == 0


def test_closed_day_takes_the_store_rows(spark, sf001):
    place = fresh_dir(spark, "test-unified")
    open_day = jobs.unified_provider_metrics(spark, sf001, "2026-03-30", table=place)
    assert {r[0] for r in open_day.where("day = '2026-03-30'").select("source").distinct().collect()} == {"live"}
    closed = jobs.unified_provider_metrics(spark, sf001, "2026-03-31", table=place)
    assert {r[0] for r in closed.where("day = '2026-03-30'").select("source").distinct().collect()} == {"batch"}
    assert closed.groupBy("provider_id", "buyer_id", "day").count().where("count > 1").count() == 0


def test_live_clients_stand_for_buyers(spark):
    owners, buyers = table(spark, "product_owners", [("A", "1")]), table(spark, "buyers", [(7, "Ada", "L"), (70, "Bo", "M")])
    sales = [(0, k, NOON, f"t{k}", "9", product, amount, client, NOON) for k, (product, amount, client) in enumerate(
        [("A", 1.5, " 7 "), ("A", float("nan"), "7"), ("A", 2.0, "07"), ("a", 2.0, "7"), (None, 2.0, "7"), ("A", 2.0, None), ("A", None, "70")])]
    feed = spark.createDataFrame(sales, ddl_schema(FEED))
    stored, live = prov.live_and_stored_metrics(table(spark, "store_sales", []), feed, buyers, owners, NOON.date())
    assert stored.count() == 0
    assert sorted(map(tuple, live.collect())) == [("1", 7, NOON.date(), 2, 1.5), ("1", 70, NOON.date(), 1, None)]


def test_incidents_merge_adjoining_runs(spark):
    """Made-up load: two rules whose runs of breaches adjoin, a breach too short to fire, and a later alarm."""
    at = lambda period, second=0: NOON + dt.timedelta(minutes=5 * period, seconds=second)
    points = table(spark, "metric_points", [(m, v, "Count", at(p), None) for m, v, p in [
        ("errors", 9.0, 0), ("errors", 9.0, 1), ("slow", 9.0, 2), ("errors", 9.0, 5), ("slow", 9.0, 9), ("errors", 1.0, 9)]])
    rules = table(spark, "alarm_rules", [("b", "errors", 5.0, "GreaterThanThreshold", 2), ("a", "slow", 5.0, "GreaterThanThreshold", 1)])
    runs = table(spark, "job_runs", [(1, "x", at(0), " ERROR", None, None, None, None), (1, "x", at(0), " ERROR", None, None, None, None),
                                     (2, "w", at(2, 299), "error", None, None, None, None), (3, "y", at(3), "error", None, None, None, None),
                                     (4, "z", at(1), "success", None, None, None, None)])
    requests = table(spark, "api_requests", [(1, "/a", 500, 10.0, at(1)), (2, "/a", 200, 30.0, at(2)), (3, "/a", 404, None, at(0)), (4, "/a", 503, 1.0, at(4))])
    got = [tuple(r) for r in ops.incidents(points, rules, runs, requests).orderBy("start_time").collect()]
    assert got == [(at(0), at(3), ["a", "b"], 2, ["w", "x"], 3, 1, 20.0), (at(9), at(10), ["a"], 0, [], 0, 0, None)]


def test_one_notification_for_each_incident(spark, sf001):
    out = fresh_dir(spark, "test-incidents")
    found = jobs.incident_report(spark, sf001, out).count()
    jobs.incident_report(spark, sf001, out)
    assert spark.read.parquet(f"{out}/notifications").count() == found > 0


def test_redelivery_changes_no_correction(spark):
    sale = lambda offset, id_, amount, minute=0: (0, offset, NOON + dt.timedelta(minutes=minute), id_, "1", "A", amount, "7", NOON)
    nan = float("nan")
    sales = [sale(1, "same", 5.001), sale(2, "changed", 5.0), sale(3, "voided", nan), sale(4, None, 1.0), sale(5, "unknown", nan), sale(6, "priced", nan)]
    store = table(spark, "store_sales", [(k, id_, 7, "A", NOON.date(), amount and Decimal(amount)) for k, id_, amount in [
        (1, "same", "2.00"), (2, "same", "3.00"), (2, "same", "3.00"), (3, "changed", "6.00"), (4, "unknown", None), (5, "priced", "1.00"), (6, "unseen", "1.00")]])
    want = [("changed", "amount", 5.0, Decimal("6.00")), ("priced", "amount", None, Decimal("1.00")), ("voided", "voided", None, None)]
    for again in ([], [sale(7, "same", 8.0, 1), sale(8, "changed", 6.0, 1)]):
        got = audits.corrected_sales(spark.createDataFrame(sales + again, ddl_schema(FEED)), store)
        assert sorted(map(tuple, got.select("transaction_id", "change", "live_amount", "store_amount").collect())) == want


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_retention_counts_every_owned_purchase(spark, request, folder):
    root = request.getfixturevalue(folder)
    purchases, owners = jobs._t(spark, root, "purchases"), jobs._t(spark, root, "product_owners")
    found = client_retention(purchases, owners)
    owned = purchases.dropDuplicates(["purchase_id"]).join(owners, F.col("product") == F.col("product_id"), "left_semi").count()
    assert found.agg(F.sum("txn_count")).first()[0] == owned
    assert found.where("months_since = 0 AND retention <> 1").count() == 0


def test_retention_without_purchases(spark):
    assert client_retention(table(spark, "purchases", []), table(spark, "product_owners", [("A", "1")])).count() == 0
