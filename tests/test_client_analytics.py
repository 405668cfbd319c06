"""Client and provider analytics on small rows built here, including the seed
sample of five clients and nine sales and the edge cases of ties, namesakes,
month ends and dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyline.operators import purchases as pur
from tallyline.operators import providers as prov
from tallyline.operators.filters import trailing

PURCHASES = "purchase_id BIGINT, buyer_id BIGINT, product STRING, purchase_date DATE, amount DECIMAL(18,2)"
BUYERS = "buyer_id BIGINT, first_name STRING, last_name STRING"
DAY = dt.date(2024, 3, 20)


@pytest.fixture()
def seed(spark):
    buyers = spark.createDataFrame([(1, "Juan", "Pérez"), (2, "María", "Gómez"), (3, "Carlos", "López"),
                                    (4, "Ana", "Martínez"), (5, "Pedro", "Rodríguez")], BUYERS)
    rows = [(1, 1, "A", D("100.50")), (2, 1, "B", D("200.75")), (3, 2, "A", D("150.25")),
            (4, 2, "C", D("300.00")), (5, 3, "B", D("250.50")), (6, 3, "C", D("175.25")),
            (7, 4, "A", D("125.75")), (8, 4, "B", D("225.00")), (9, 5, "C", D("275.50"))]
    purchases = spark.createDataFrame([(i, b, p, DAY, a) for i, b, p, a in rows], PURCHASES)
    return purchases, buyers


def test_seed_daily_report_has_nine_single_rows(seed):
    purchases, buyers = seed
    rows = pur.daily_client_report(purchases, buyers, DAY + dt.timedelta(days=1)).collect()
    assert len(rows) == 9 and all(r.txn_count == 1 for r in rows)


def test_seed_average_ticket_and_baselines(seed):
    purchases, buyers = seed
    row = pur.average_ticket(purchases, DAY + dt.timedelta(days=1)).collect()[0]
    assert row.txn_count == 9 and row.avg_amount == pytest.approx(1803.50 / 9)
    above_sale = {r.buyer_id for r in pur.clients_above_average(purchases, buyers, "sale").collect()}
    above_client = {r.buyer_id for r in pur.clients_above_average(purchases, buyers, "client").collect()}
    assert above_sale == {1, 2, 3, 4, 5}
    assert above_client == {2, 3}


def test_seed_ranking(seed):
    purchases, buyers = seed
    ranks = {r.buyer_id: r.sales_rank for r in pur.client_ranking(purchases, buyers, DAY, buckets=3).collect()}
    assert ranks == {2: 1, 3: 2, 4: 3, 1: 4, 5: 5}


def test_ties_share_a_rank_and_top_k_prefers_lower_id(spark):
    buyers = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y"), (3, "C", "Z"), (4, "D", "W")], BUYERS)
    purchases = spark.createDataFrame(
        [(1, 2, "P", DAY, D("300")), (2, 1, "P", DAY, D("300")), (3, 3, "P", DAY, D("100")),
         (4, 4, "P", DAY, None), (4, 4, "P", DAY, None)], PURCHASES)
    for buckets in (1, 2, 5):
        ranks = {r.buyer_id: r.sales_rank
                 for r in pur.client_ranking(purchases, buyers, DAY, buckets=buckets).collect()}
        assert ranks == {1: 1, 2: 1, 3: 3, 4: 4}
    top = pur.top_clients(purchases, buyers, DAY, limit=1).collect()
    assert [r.buyer_id for r in top] == [1]
    assert [r.buyer_id for r in pur.top_clients(purchases, buyers, DAY, limit=4).collect()] == [1, 2, 3, 4]


@pytest.mark.parametrize("limit", [0, 101, -1, 2.5, True])
def test_top_clients_rejects_bad_limits(spark, limit):
    empty = spark.createDataFrame([], PURCHASES)
    with pytest.raises(ValueError):
        pur.top_clients(empty, spark.createDataFrame([], BUYERS), DAY, limit=limit)


def test_namesakes_stay_apart_by_id(spark):
    buyers = spark.createDataFrame([(1, "Ana", "Ruiz"), (2, "Ana", "Ruiz"), (3, None, "Solo")], BUYERS)
    purchases = spark.createDataFrame(
        [(1, 1, "P", DAY, D("10")), (2, 2, "P", DAY, D("20")), (3, 3, "P", DAY, D("5")),
         (3, 3, "P", DAY, D("5")), (4, 9, "P", DAY, D("7"))], PURCHASES)
    totals = {r.buyer_id: (r.full_name, r.total_amount) for r in pur.client_totals(purchases, buyers).collect()}
    assert totals == {1: ("Ana Ruiz", D("10.00")), 2: ("Ana Ruiz", D("20.00")), 3: (None, D("5.00"))}


def test_month_end_clamps(spark):
    purchases = spark.createDataFrame(
        [(1, 1, "P", dt.date(2024, 2, 29), D("1")), (2, 1, "P", dt.date(2024, 2, 28), D("1")),
         (3, 1, "P", dt.date(2024, 9, 2), D("1"))], PURCHASES)
    kept = {r.purchase_id for r in trailing(purchases, "2024-08-31", months=6).collect()}
    assert kept == {1, 3}


def test_average_ticket_on_no_rows(spark):
    row = pur.average_ticket(spark.createDataFrame([], PURCHASES), "2024-01-01").collect()[0]
    assert row.txn_count == 0 and row.avg_amount is None


def test_batch_totals_example_and_empty(spark):
    schema = ("transaction_id STRING, client_name STRING, product_id STRING, quantity BIGINT, "
              "amount DECIMAL(18,2), event_time TIMESTAMP")
    when = dt.datetime(2024, 3, 21)
    txns = spark.createDataFrame([("1", "Juan Pérez", "Producto1", 2, D("200.0"), when),
                                  ("2", "María López", "Producto1", 3, D("300.0"), when)], schema)
    row = pur.batch_totals(txns).collect()[0]
    assert (row.txn_count, row.total_amount, row.total_quantity) == (2, D("500.00"), 5)
    empty = pur.batch_totals(spark.createDataFrame([], schema)).collect()[0]
    assert (empty.txn_count, empty.total_amount, empty.total_quantity) == (0, D("0.00"), 0)
    by_name = {r.client_name: r.total_amount for r in pur.totals_by_name(txns).collect()}
    assert by_name == {"Juan Pérez": D("200.00"), "María López": D("300.00")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_provider_reports_hold_every_row_sorted(spark, folder):
    from tests.conftest import data_root
    sf001 = str(data_root() / folder)
    from tallyline.plans import jobs
    export = jobs.daily_provider_export(spark, sf001)
    docs = jobs.provider_day_documents(spark, sf001).collect()
    assert sum(d.row_count for d in docs) == export.count()
    for d in docs:
        keys = [(r.product, r.buyer_id, r.purchase_date) for r in d.report_rows]
        assert keys == sorted(keys) and len(keys) == d.row_count
    flat = sorted((d.provider_id, *tuple(r)) for d in docs for r in d.report_rows)
    want = sorted(tuple(r)[:-1] for r in export.collect())
    assert flat == want


def test_export_providers_are_disjoint_and_cover_owned_products(spark, sf001):
    from tallyline.sources.tables import read_table
    purchases, buyers = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "buyers")
    owners = read_table(spark, sf001, "product_owners")
    rows = prov.daily_export_rows(purchases, buyers, owners, "2026-03-31")
    keys = rows.select("product", "buyer_id", "purchase_date")
    assert keys.count() == keys.distinct().count()
    owned = {r.product_id for r in owners.collect()}
    report = pur.daily_client_report(purchases, buyers, "2026-03-31")
    assert report.where(report.product.isin(*owned)).count() == rows.count()


def test_sharded_reports_hold_the_same_rows(spark, sf001):
    from tallyline.sources.tables import read_table
    rows = prov.daily_export_rows(read_table(spark, sf001, "purchases"), read_table(spark, sf001, "buyers"),
                                  read_table(spark, sf001, "product_owners"), "2026-03-31")
    whole = prov.provider_reports(rows).collect()
    sharded = prov.provider_reports(rows, shards=4).collect()
    assert sum(r.row_count for r in sharded) == sum(r.row_count for r in whole) == rows.count()
    assert {r.shard for r in sharded} <= {0, 1, 2, 3}
