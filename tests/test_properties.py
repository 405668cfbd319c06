"""Property tests against brute-force versions: the distributed ranking, the
range tiling of split reads, and the watermark replay against a real stream on
random out-of-order batches."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.operators import replay
from tallyline.operators.ranking import competition_rank
from tallyline.sources.feed import parse_sale_messages, read_feed_stream
from tallyline.sources.split_read import read_split
from tallyline.streaming import tables
from tests.compare import assert_rows_match

FEED = "shard INT, msg_offset BIGINT, arrival_time TIMESTAMP, msg_key BINARY, payload BINARY"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 30)), min_size=1, max_size=40),
       buckets=st.integers(1, 6))
def test_competition_rank_matches_brute_force(spark, values, buckets):
    rows = [(i, None if v is None else Decimal(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id BIGINT, total DECIMAL(28,2)")
    got = {r.id: r.rank for r in competition_rank(df, "total", "rank", buckets).collect()}
    numbers = [v for v in values if v is not None]
    want = {i: (1 + sum(1 for w in numbers if w > v)) if v is not None else 1 + len(numbers)
            for i, v in enumerate(values)}
    assert got == want


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=30),
       splits=st.integers(1, 12))
def test_split_ranges_tile_every_value(spark, ids, splits):
    split = read_split(spark.createDataFrame([(i,) for i in ids], "k BIGINT"), "k", splits)
    rows = split.select("k", F.spark_partition_id().alias("part")).collect()
    assert Counter(r.k for r in rows) == Counter(ids)
    order = sorted((r.part, r.k is not None, r.k or 0) for r in rows)
    assert [(known, k) for _, known, k in order] == sorted((i is not None, i or 0) for i in ids)


def _random_batches(seed: int, batches: int = 6):
    rng = random.Random(seed)
    start = dt.datetime(2024, 5, 1, 12, 0)
    out, offset, max_event = [], 0, start
    for b in range(batches):
        arrival = start + dt.timedelta(minutes=3 * b + 1)
        rows = []
        for _ in range(rng.randint(1, 6)):
            event = arrival - dt.timedelta(seconds=rng.choice([5, 40, 70, 130, 400, 1000]))
            max_event = max(max_event, event)
            payload = {"transaction_id": f"t{offset}", "provider_id": rng.choice(["1", "2", None]),
                       "product_id": rng.choice(["PRODUCT_01", "PRODUCT_03"]),
                       "amount": rng.choice([1.5, 20.0, 0.0, None]), "client_id": rng.choice(["c1", "c2"]),
                       "timestamp": event.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"}
            rows.append((0, offset, arrival, b"k", json.dumps(payload).encode()))
            offset += 1
        out.append(rows)
    return out


def test_replay_equals_stream_on_random_batches(spark):
    batches = _random_batches(7)
    base = tempfile.mkdtemp(prefix="random-stream-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{base}/landing/batch={i:04d}")
        messages = read_feed_stream(spark, f"{base}/landing").drop("batch")
        now = {"availableNow": True}
        for q in (tables.start_minutes(messages, tables.provider_minutes(), f"{base}/minutes", f"{base}/cp-minutes", now),
                  tables.start_minutes(messages, tables.throughput_minutes(), f"{base}/throughput", f"{base}/cp-throughput", now),
                  tables.start_counters(messages, f"{base}/counters", f"{base}/cp-counters", now, "10 minutes")):
            q.awaitTermination()
    parsed = parse_sale_messages(spark.createDataFrame([r for b in batches for r in b], FEED),
                                 keep=("shard", "msg_offset", "arrival_time"))
    plain = spark.read.parquet
    for stored, expected in ((plain(f"{base}/minutes"), replay.minute_provider_metrics(parsed)),
                             (plain(f"{base}/throughput"), replay.minute_throughput(parsed)),
                             (tables.read_counters(spark, f"{base}/counters"), replay.running_daily_counters(parsed, "10 minutes"))):
        assert_rows_match(stored.select(*expected.columns).collect(), expected.collect())


def test_daily_export_scans_purchases_once(spark, sf001):
    from tallyline.operators import providers as prov
    from tallyline.sources.tables import read_table
    rows = prov.daily_export_rows(read_table(spark, sf001, "purchases"), read_table(spark, sf001, "buyers"),
                                  read_table(spark, sf001, "product_owners"), "2026-03-31")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("purchases.parquet") == 1
