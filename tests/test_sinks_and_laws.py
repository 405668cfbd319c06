"""Writers and the laws of the publishing jobs: reruns replace only their own
partitions, merges are idempotent, compaction caps files, messages round-trip,
approximate measures stay within their stated error."""

from __future__ import annotations

import datetime as dt
import glob
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyline.operators import events as ev
from tallyline.operators import operations as ops
from tallyline.plans import jobs
from tallyline.sinks import writers
from tallyline.sources.tables import read_table
from tests.conftest import data_root


def _scratch(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_daily_export_rerun_replaces_only_its_run_date(spark, sf001):
    out = f"{_scratch('export')}/exports"
    first = jobs.daily_provider_export(spark, sf001, "2026-03-31", out=out)
    first_rows = sorted(map(tuple, first.collect()))
    jobs.daily_provider_export(spark, sf001, "2026-03-20", out=out)
    again = jobs.daily_provider_export(spark, sf001, "2026-03-31", out=out)
    assert sorted(map(tuple, again.collect())) == first_rows
    folders = {p.split("/")[-2] for p in glob.glob(f"{out}/run_date=*/provider_id=*")}
    assert folders == {"run_date=2026-03-31", "run_date=2026-03-20"}


def test_daily_metrics_merge_is_idempotent_and_keeps_other_days(spark, sf001):
    table = f"{_scratch('metrics')}/daily_metrics"
    other = jobs.daily_metrics_upsert(spark, sf001, "2026-03-15", table=table).collect()
    once = jobs.daily_metrics_upsert(spark, sf001, "2026-03-16", table=table).collect()
    twice = jobs.daily_metrics_upsert(spark, sf001, "2026-03-16", table=table).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))
    stored = spark.read.parquet(table)
    kept = stored.where(F.col("event_date") == F.lit("2026-03-15").cast("date")).count()
    assert kept == len(other)


def test_upsert_replaces_matching_keys_only(spark):
    table = f"{_scratch('upsert')}/t"
    schema = "day DATE, k STRING, v BIGINT"
    d = dt.date(2026, 1, 1)
    writers.upsert_table(spark, spark.createDataFrame([(d, "a", 1), (d, "b", 2), (d, None, 3)], schema),
                         table, ["day", "k"], ["day"])
    writers.upsert_table(spark, spark.createDataFrame([(d, "b", 20), (d, None, 30)], schema),
                         table, ["day", "k"], ["day"])
    got = sorted((r.k or "", r.v) for r in spark.read.parquet(table).collect())
    assert got == [("", 30), ("a", 1), ("b", 20)]


def test_ledger_upsert_last_write_wins(spark):
    ledger = f"{_scratch('ledger')}/ledger"
    schema = ("job_name STRING, run_id BIGINT, last_run_time TIMESTAMP, status STRING, "
              "records_processed STRING, error_message STRING")
    new = spark.createDataFrame([("j", 2, dt.datetime(2026, 1, 2), "success", "5", None)], schema)
    old = spark.createDataFrame([("j", 1, dt.datetime(2026, 1, 1), "error", None, "boom")], schema)
    writers.upsert_small_table(spark, new, ledger, "job_name", ["last_run_time", "run_id"])
    writers.upsert_small_table(spark, old, ledger, "job_name", ["last_run_time", "run_id"])
    (row,) = spark.read.parquet(ledger).collect()
    assert (row.run_id, row.status) == (2, "success")


def test_compaction_caps_rows_per_file(spark, sf001):
    target = f"{_scratch('compact')}/compacted"
    source = f"{sf001}/sale_log.parquet"
    schema = read_table(spark, sf001, "sale_log").schema
    writers.compact_table(spark, source, target, schema, rows_per_file=5000)
    files = glob.glob(f"{target}/*.parquet")
    counts = [pq.ParquetFile(f).metadata.num_rows for f in files]
    total = sum(counts)
    assert total == read_table(spark, sf001, "sale_log").count()
    assert max(counts) <= 5000 and len(files) <= math.ceil(total / 5000) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_messages_round_trip(spark, folder):
    sf001 = str(data_root() / folder)
    msgs = jobs.publish_new_sales(spark, sf001)
    parsed = msgs.select(F.from_json("payload", "client_id STRING, product_id STRING, amount DOUBLE, "
                                                "event_time TIMESTAMP").alias("m"), "msg_key", "payload")
    source = (read_table(spark, sf001, "sale_log")
              .where((F.col("event_time") > F.lit("2026-03-15T00:00:00Z").cast("timestamp"))
                     & (F.col("event_time") <= F.lit("2026-03-15T01:00:00Z").cast("timestamp"))))
    got = sorted((m.m.client_id, m.m.product_id, m.m.amount, m.m.event_time) for m in parsed.collect())
    want = sorted((r.client_id, r.product_id, r.amount, r.event_time) for r in source.collect())
    assert got == want
    keys = msgs.select(F.sort_array(F.json_object_keys("payload")).alias("k")).distinct().collect()
    assert [r.k for r in keys] == [["amount", "client_id", "event_time", "product_id"]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoded_purchases_round_trip(spark, folder):
    sf001 = str(data_root() / folder)
    encoded = jobs.encode_sale_messages(spark, sf001)
    back = encoded.select("purchase_id", F.from_json(
        "payload", "client_id BIGINT, product STRING, amount DECIMAL(18,2), sale_date DATE").alias("m"))
    got = back.select("purchase_id", "m.client_id", "m.product", "m.amount", "m.sale_date")
    want = read_table(spark, sf001, "purchases").select("purchase_id", "buyer_id", "product", "amount",
                                                        "purchase_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    keys = encoded.select(F.sort_array(F.json_object_keys("payload")).alias("k")).distinct().collect()
    assert [r.k for r in keys] == [["amount", "client_id", "product", "sale_date"]]


def test_approx_distinct_clients_within_error(spark, sf001):
    events = read_table(spark, sf001, "sale_log")
    approx = ev.approx_distinct_clients(events)
    timed = events.where(F.col("provider_id").isNotNull() & F.col("client_id").isNotNull()
                         & F.col("event_time").isNotNull())
    exact = timed.groupBy("provider_id", F.to_date("event_time").alias("event_date")) \
        .agg(F.count_distinct("client_id").alias("exact"))
    rows = approx.join(exact, ["provider_id", "event_date"]).collect()
    errors = [abs(r.approx_clients - r.exact) / r.exact for r in rows]
    assert len(rows) == approx.count()
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_latency_percentiles_within_rank_error(spark, sf001):
    requests = read_table(spark, sf001, "api_requests")
    got = {(r.endpoint, r.hour_start): r for r in ops.latency_percentiles(requests).collect()}
    values = {}
    for r in requests.where(F.col("latency_ms").isNotNull()).select(
            "endpoint", F.date_trunc("hour", "event_time").alias("h"), "latency_ms").collect():
        values.setdefault((r.endpoint, r.h), []).append(r.latency_ms)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].requests == n
        for q, field in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= getattr(got[key], field) <= vals[hi - 1]


def test_alarm_gap_ends_a_run(spark):
    points = spark.createDataFrame(
        [("errors", 20.0, dt.datetime(2026, 1, 1, 0, 1)), ("errors", 30.0, dt.datetime(2026, 1, 1, 0, 11)),
         ("errors", 40.0, dt.datetime(2026, 1, 1, 0, 16)), ("errors", None, dt.datetime(2026, 1, 1, 0, 6))],
        "metric STRING, value DOUBLE, event_time TIMESTAMP")
    rules = spark.createDataFrame(
        [("r2", "errors", 10.0, "GreaterThanThreshold", 2)],
        "rule_name STRING, metric STRING, threshold DOUBLE, comparison STRING, periods INT")
    fired = [r.period_start for r in ops.evaluate_alarms(points, rules).collect()]
    assert fired == [dt.datetime(2026, 1, 1, 0, 15)]


def test_mean_of_monthly_means(spark):
    schema = ("transaction_id STRING, provider_id STRING, product_id STRING, amount DOUBLE, "
              "client_id STRING, event_time TIMESTAMP")
    events = spark.createDataFrame(
        [("1", "1", "P", 10.0, "c", dt.datetime(2026, 1, 5)), ("2", "1", "P", 30.0, "c", dt.datetime(2026, 1, 6)),
         ("3", "1", "P", 50.0, "c", dt.datetime(2026, 2, 5)), ("4", "1", "P", 0.0, "c", dt.datetime(2026, 2, 6)),
         ("5", "1", "P", float("nan"), "c", dt.datetime(2026, 2, 7))], schema)
    (row,) = ev.provider_year_summary(ev.provider_monthly_metrics(events), 2026).collect()
    assert (row.mean_of_monthly_avgs, row.client_product_months, row.txn_count) == (35.0, 2, 3)


@pytest.mark.parametrize("name", ["purchases_since", "sales_on_day", "provider_sales", "sales_in_range"])
def test_filters_reach_the_scan(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan.split("FileScan")[1]


@pytest.mark.parametrize("splits", [1, 3, 16])
def test_split_read_is_independent_of_splits(spark, sf001, splits):
    from tallyline.sources.split_read import read_split
    whole = read_table(spark, sf001, "purchases")
    split = read_split(whole, "purchase_id", splits)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    assert split._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_top_k_per_provider_limits_before_the_shuffle(spark, sf001):
    df = ev.top_clients_per_provider(read_table(spark, sf001, "sale_log"), "2026-03-16")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_flagship_reads_only_needed_columns_and_pushes_the_date(spark, sf001):
    plan = jobs.daily_client_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(purchase_date,2026-03-30)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_split_join_equals_plain_join(spark, sf001, how):
    from tallyline.operators.relational import hot_keys, join_split_hot
    purchases, buyers = read_table(spark, sf001, "purchases"), read_table(spark, sf001, "buyers")
    assert [r.buyer_id for r in hot_keys(purchases, "buyer_id", 0.05).collect()] == [10001]
    split = join_split_hot(purchases, buyers, "buyer_id", how, fraction=0.01)
    plain = purchases.join(buyers, "buyer_id", how)
    cols = plain.columns
    assert split.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(split.select(*cols)).count() == 0


def test_catalog_table_is_replaced(spark, sf0001):
    location = _scratch("catalog") + "/serving_db"
    monthly = ev.provider_monthly_metrics(read_table(spark, sf0001, "sale_log"))
    writers.replace_catalog_table(spark, monthly, "serving_test", "provider_metrics", ["provider_id"], location)
    writers.replace_catalog_table(spark, monthly, "serving_test", "provider_metrics", ["provider_id"], location)
    assert spark.table("serving_test.provider_metrics").count() == monthly.count()


def test_partitioned_compaction_caps_files(spark, sf001):
    source = f"{_scratch('compact-src')}/sale_log"
    events = read_table(spark, sf001, "sale_log")
    events.repartition(16).write.partitionBy("provider_id").parquet(source)
    target = f"{_scratch('compact-dst')}/sale_log"
    schema = spark.read.parquet(source).schema
    writers.compact_table(spark, source, target, schema, rows_per_file=1000, partition_by=["provider_id"])
    counts = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{target}/*/*.parquet")]
    assert max(counts) <= 1000 and sum(counts) == events.count()
    back = spark.read.parquet(target).select(*events.columns)
    assert back.exceptAll(events).count() == 0 and events.exceptAll(back).count() == 0


def test_partial_export_keeps_other_partitions(spark, sf0001):
    out = f"{_scratch('export-partial')}/purchases"
    purchases = read_table(spark, sf0001, "purchases")
    writers.export_parquet(purchases, out, ["purchase_date"])
    one_day = purchases.where(F.col("purchase_date") == F.lit("2026-03-30").cast("date"))
    writers.export_parquet(one_day, out, ["purchase_date"], replace_all=False)
    back = writers.read_back(spark, out, purchases.schema)
    assert back.exceptAll(purchases).count() == 0 and purchases.exceptAll(back).count() == 0
    writers.export_parquet(one_day, out, ["purchase_date"])
    assert writers.read_back(spark, out, purchases.schema).count() == one_day.count()
