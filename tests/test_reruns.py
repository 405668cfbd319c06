"""Reruns, repeated publishing, folder tables and other cases that change between runs."""

from __future__ import annotations

import glob
import math
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyline.operators import filters as flt
from tallyline.operators import operations as ops
from tallyline.operators.quality import buyer_name_quality
from tallyline.operators.ranking import dense_value_ranks
from tallyline.plans import jobs
from tallyline.schemas import table_schema
from tallyline.sinks import writers
from tallyline.sinks.publishing import unpublished
from tallyline.sources.feed import message_faults, parse_sale_messages
from tallyline.sources.split_read import limits_query, range_conditions
from tallyline.sources.tables import read_json_events, read_table
from tallyline.streaming.dedup import store_first_arrivals
from tests.compare import assert_rows_match


def copied(spark, source, target, **changed):
    """A tables folder in which some tables are changed; all are folders of part files."""
    for name in ("purchases", "buyers", "product_owners"):
        changed.get(name, lambda t: t)(read_table(spark, source, name)).repartition(3).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_feed_table_as_a_folder(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "sale_feed")
    feed.repartition(4).write.parquet(f"{tmp_path}/sale_feed.parquet")
    out, checkpoint = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for _ in range(2):  # the second run finds nothing new
        got = jobs.ingest_sale_feed(spark, str(tmp_path), out, checkpoint)
        assert got.count() == feed.count()
        assert got.select("shard", "msg_offset").distinct().count() == feed.count()
    assert jobs.ingest_sale_feed(spark, sf0001).count() == feed.count()


def test_corrected_exports_lose_emptied_providers(spark, sf0001, tmp_path):
    owned = [r.product_id for r in read_table(spark, sf0001, "product_owners").where("provider_id = '2'").collect()]
    later = copied(spark, sf0001, tmp_path / "later",
                   purchases=lambda t: t.where(~F.col("product").isin(owned) | F.col("product").isNull()))
    for job, first, other in ((jobs.daily_provider_export, ("2026-03-31",), ("2026-03-20",)),
                              (jobs.provider_day_documents, ("2026-03-31",), ("2026-03-20",)),
                              (jobs.backfill_provider_exports, ("2026-03-28", "2026-03-31"), ("2026-03-20", "2026-03-21"))):
        out = f"{tmp_path}/{job.__name__}"
        job(spark, sf0001, *other, out=out)
        untouched = sorted(glob.glob(f"{out}/run_date={other[0]}/provider_id=*/*"))
        assert job(spark, sf0001, *first, out=out).where("provider_id = '2'").count() > 0
        again = job(spark, later, *first, out=out)
        assert again.count() > 0 and again.where("provider_id = '2'").count() == 0
        assert not glob.glob(f"{out}/run_date={first[-1]}/provider_id=2")
        assert untouched and untouched == sorted(glob.glob(f"{out}/run_date={other[0]}/provider_id=*/*"))


def test_overlapping_ranges_publish_each_sale_once(spark, sf001, tmp_path):
    hours = [f"2026-03-15T0{h}:00:00Z" for h in range(6)]
    counts = {}
    for a, b in ((1, 2), (3, 4), (0, 5), (1, 2), (2, 3)):
        got = jobs.publish_new_sales(spark, sf001, hours[a], hours[b], out=str(tmp_path))
        picked = flt.between_times(read_table(spark, sf001, "sale_log"), hours[a], hours[b])
        counts[a, b] = got.count()
        assert counts[a, b] == picked.count() > 0
        assert spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path)).count() == (
            counts[0, 5] if (0, 5) in counts else sum(counts.values()))


def test_gaps_between_published_ranges():
    assert unpublished(0, 10, []) == [(0, 10)]
    assert unpublished(0, 10, [(2, 4), (3, 5), (8, 12)]) == [(0, 2), (5, 8)]
    assert unpublished(3, 4, [(2, 5)]) == []


BROKEN = ['{"amount": 1} xyz', '{"amount": 1}{"amount": 2}', "{'amount': 1}", '{"amount": NaN}', '{"amount": 1', "[]", "1", "", None,
          '{"amount": 1},{"amount": 2}', '{"amount": 1},"z":1,"q":2', '{"amount": 1}],"x":[0', '{"amount": 1}],"m":[{"amount": 2}']


def test_only_whole_objects_parse(spark):
    whole = '{"transaction_id":"t","provider_id":"1","product_id":"p","amount":1.5,"client_id":"c","timestamp":"2026-03-30T10:00:00Z","note":"[a]"}'
    rows = [(0, k, text) for k, text in enumerate([*BROKEN, whole, f" {whole}\n"])]
    messages = spark.createDataFrame(rows, "shard int, msg_offset long, payload string")
    good = {r.msg_offset for r in parse_sale_messages(messages).where("amount IS NOT NULL").collect()}
    faults = {r.msg_offset: r.reason for r in message_faults(messages).collect()}
    assert good == {len(BROKEN), len(BROKEN) + 1}
    assert {k for k, reason in faults.items() if reason == "not_json"} == set(range(len(BROKEN)))
    assert all(faults[k] is None for k in good)


@pytest.mark.parametrize("ranges", [1, 8, 2000])
def test_ranking_with_any_number_of_ranges(spark, ranges):
    values = spark.range(3000).select((F.col("id") % 700).cast("double").alias("v"))
    got = {r.v: r["rank"] for r in dense_value_ranks(values, "v", ranges).collect()}
    counts = {float(v): len(range(v, 3000, 700)) for v in range(700)}
    assert got == {v: 1 + sum(n for u, n in counts.items() if u > v) for v in counts}


@pytest.mark.parametrize("partition_by", [[], ["provider_id"]])
def test_compaction_of_uneven_files_and_partitions(spark, tmp_path, partition_by):
    """One partition holds nearly all rows, one is null, and rows of all lie mixed in each file."""
    provider = F.when(F.col("id") % 50 == 1, None).when(F.col("id") % 50 == 2, "2").otherwise("1")
    columns = {"event_time": F.timestamp_seconds("id"), "provider_id": provider}
    log = spark.range(10_007).select(*[columns.get(f.name, F.col("id").cast(f.dataType)).alias(f.name) for f in table_schema("sale_log")])
    for k, rows in enumerate((1, 37, 5000, 9000)):
        (log.where(f"event_time < timestamp_seconds({rows})").repartition(k * 5 + 1).write.mode("append")
         .partitionBy(*partition_by).parquet(f"{tmp_path}/in"))
    writers.compact_table(spark, f"{tmp_path}/in", f"{tmp_path}/out", table_schema("sale_log"), 100, partition_by)
    back = writers.read_back(spark, f"{tmp_path}/out", table_schema("sale_log"))
    source = writers.read_back(spark, f"{tmp_path}/in", table_schema("sale_log"))
    assert back.exceptAll(source).count() == source.exceptAll(back).count() == 0
    folders = glob.glob(f"{tmp_path}/out/provider_id=*") if partition_by else [f"{tmp_path}/out"]
    for folder in folders:
        sizes = [pq.read_metadata(f).num_rows for f in glob.glob(f"{folder}/*.parquet")]
        assert max(sizes) <= 100 and len(sizes) == math.ceil(sum(sizes) / 100)


def test_upsert_reads_only_touched_partitions(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(list(r), "day string, k string, v int")
    table = f"{tmp_path}/t"
    writers.upsert_table(spark, rows(("a", "x", 1), ("a", None, 2), ("b", "x", 3), (None, "y", 4)), table, ["day", "k"], ["day"])
    writers.upsert_table(spark, rows(("a", None, 5), (None, "y", 6), ("c", "z", 7)), table, ["day", "k"], ["day"])
    got = writers.read_back(spark, table, rows(("a", "a", 1)).schema).collect()
    assert sorted(r.v for r in got) == [1, 3, 5, 6, 7]


def test_json_events_take_the_timestamp_field(spark, tmp_path):
    (tmp_path / "e.json").write_text('{"transaction_id":"t","amount":2.5,"timestamp":"2026-03-30T10:00:00.123456Z"}\n{}\n')
    rows = read_json_events(spark, str(tmp_path)).collect()
    assert sorted(str(r.event_time) for r in rows) == ["2026-03-30 10:00:00.123456", "None"]


def test_alarms_fire_on_points_of_the_logs(spark):
    runs = spark.createDataFrame([(k // 2, "job", f"2026-03-30 10:0{k // 4}:00", "Error ", 1.5) for k in range(8)],
                                 "run_id long, job_name string, run_time string, status string, seconds double"
                                 ).withColumn("run_time", F.col("run_time").cast("timestamp"))
    requests = spark.createDataFrame([("/a", 200, 5.0), ("/a", 500, None)], "endpoint string, status_code int, latency_ms double"
                                     ).withColumn("event_time", F.lit("2026-03-30 10:00:01").cast("timestamp"))
    points = ops.log_metric_points(runs, requests)
    found = sorted((r.metric, r.value, len(r.dimensions or [])) for r in points.collect())
    assert found == [("api_latency", 5.0, 1), *[("function_seconds", 1.5, 1)] * 4, ("processed_transactions", 4.0, 0),
                     ("processing_errors", 4.0, 0), ("request_count", 1.0, 2), ("request_count", 1.0, 2), ("success_rate", 0.0, 0)]
    rules = spark.createDataFrame([("errors", "processing_errors", 3.0, "GreaterThanThreshold", 1)], table_schema("alarm_rules"))
    assert ops.evaluate_alarms(points, rules).count() == 1


def test_missed_sales(spark, sf0001):
    sales, feed = read_table(spark, sf0001, "store_sales"), read_table(spark, sf0001, "sale_feed")
    seen = {r.transaction_id for r in parse_sale_messages(feed).collect()}
    expected = {r.purchase_id for r in sales.collect() if r.transaction_id not in seen}
    got = [r.purchase_id for r in jobs.missed_live_sales(spark, sf0001).collect()]
    assert sorted(got) == sorted(expected) and expected


@pytest.mark.parametrize("job", [jobs.large_sale_alerts, jobs.large_sale_points, jobs.unparsable_messages, jobs.dedup_sale_stream])
def test_live_tables_grow_by_new_messages_only(spark, sf001, tmp_path, job):
    feed = read_table(spark, sf001, "sale_feed")
    half = feed.agg(F.percentile_approx(F.col("arrival_time").cast("long"), 0.5)).first()[0]
    early = F.col("arrival_time").cast("long") <= half
    places = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    counts = []
    for part in (feed.where(early), feed.where(~early), feed.limit(0)):
        part.write.mode("append").parquet(f"{tmp_path}/sale_feed.parquet")
        stored = job(spark, str(tmp_path), out=places[0], checkpoint=places[1])
        counts.append(stored.count())
    assert 0 < counts[0] < counts[1] == counts[2]
    whole = job(spark, sf001)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0


def test_replayed_batch_replaces_its_first_arrivals(spark, sf0001, tmp_path):
    parsed = parse_sale_messages(read_table(spark, sf0001, "sale_feed"), keep=("shard", "msg_offset", "arrival_time"))
    counts = []
    for number in (0, 1, 1, 0):
        store_first_arrivals(parsed, str(tmp_path / "t"), number)
        counts.append(spark.read.parquet(str(tmp_path / "t")).where("transaction_id IS NOT NULL").count())
    assert len(set(counts)) == 1 and counts[0] > 0


def test_lookup_reads_the_stored_counters_only(spark, sf001, tmp_path):
    table = str(tmp_path / "counters")
    jobs.running_daily_counters(spark, sf001, out=table)
    read_table(spark, sf001, "product_owners").write.parquet(f"{tmp_path}/product_owners.parquet")  # there is no feed here
    stored = jobs.provider_day_counters(spark, str(tmp_path), table=table)
    replayed = jobs.provider_day_counters(spark, sf001)
    assert_rows_match(stored.collect(), replayed.collect(), context="provider day counters")
    assert replayed.count() > 0
    assert "PartitionFilters: [isnotnull(event_date" in stored._jdf.queryExecution().executedPlan().toString()


def test_alarms_watch_the_stored_log_points(spark, sf001, tmp_path):
    jobs.log_metric_points(spark, sf001, table=f"{tmp_path}/points")
    direct = ops.evaluate_alarms(read_table(spark, sf001, "metric_points").limit(0).unionByName(
        ops.log_metric_points(read_table(spark, sf001, "job_runs"), read_table(spark, sf001, "api_requests"))),
        read_table(spark, sf001, "alarm_rules"))
    assert_rows_match(jobs.evaluate_alarms(spark, sf001, points=f"{tmp_path}/points").collect(), direct.collect())


def test_split_limits_give_near_equal_parts_of_sparse_ids(spark):
    rows = spark.range(5_000).select((F.col("id") * F.col("id") * F.col("id")).alias("key")).union(
        spark.createDataFrame([(None,), (None,)], "key long"))
    rows.createOrReplaceTempView("sparse_keys")
    limits = [r.v for r in spark.sql(limits_query("sparse_keys", "key", 8)).collect()]
    parts = [rows.where(condition).count() for condition in range_conditions("key", limits)]
    assert len(parts) == 8 and sum(parts) == 5_002 and max(parts) - min(parts) <= 3
    assert [rows.where(c).count() for c in range_conditions("key", [])] == [5_002]


def test_name_cleaning_laws(spark):
    """Padding or decomposing a name changes neither its clean form nor its namesakes."""
    plain = [(1, "José", "Núñez"), (2, "josé", "núñez"), (3, "Ana", "ÅNGSTRÖM"), (4, None, "x"), (5, "", "x"), (6, "", "x")]
    changed = [(n, f and f"\u2003{unicodedata.normalize('NFD', f)}\u00a0", l and unicodedata.normalize("NFD", l) + "\t") for n, f, l in plain]
    schema = "buyer_id long, first_name string, last_name string"
    reports = [sorted(buyer_name_quality(spark.createDataFrame(rows, schema)).collect()) for rows in (plain, changed)]
    kept = [[(r.buyer_id, r.clean_first_name, r.clean_last_name, r.namesakes) for r in rows] for rows in reports]
    assert kept[0] == kept[1] and [r[-1] for r in kept[0]] == [1, 1, 0, 0, 0, 0]
    assert [r.decomposed for r in reports[1]] == [True, True, True, False, False, False]
    assert all(r.padded for r in reports[1]) and not any(r.padded for r in reports[0])
    clean = buyer_name_quality(spark.createDataFrame([r[:3] for r in kept[1]], schema)).collect()
    assert sorted((r.buyer_id, r.clean_first_name, r.clean_last_name, r.namesakes) for r in clean) == kept[0]
