"""The live jobs run as real Structured Streaming queries over message files that
land one arrival minute at a time, restarting from their checkpoints before every
batch. Their final output must equal the batch replay of the same messages."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyline.operators import replay
from tallyline.plans import jobs
from tallyline.schemas import table_schema
from tallyline.sources.feed import parse_sale_messages, read_feed_stream
from tallyline.sources.tables import read_table
from tallyline.streaming import jobs as live
from tallyline.streaming import tables, transforms
from tests.compare import assert_rows_match

FEED = "shard INT, msg_offset BIGINT, arrival_time TIMESTAMP, msg_key BINARY, payload BINARY"
AVAILABLE_NOW = {"availableNow": True}


def _message(offset, arrival, event, amount, client="c1", product="PRODUCT_03", provider="2", tx=None,
             null_id=False):
    payload = {"transaction_id": None if null_id else (tx or f"t{offset}"), "provider_id": provider,
               "product_id": product, "amount": amount, "client_id": client,
               "timestamp": event.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"}
    return (0, offset, arrival, product.encode(), json.dumps(payload).encode())


def _t(hh, mm, ss=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss)


# Three arrival minutes of one provider and product; the last batch brings a
# message that is too late for its window.
BATCHES = [
    [_message(1, _t(10, 1, 1), _t(10, 0, 10), 10), _message(2, _t(10, 1, 2), _t(10, 0, 50), 20),
     _message(3, _t(10, 1, 3), _t(10, 1, 0), 5)],
    [_message(4, _t(10, 6, 1), _t(10, 0, 30), 30), _message(5, _t(10, 6, 2), _t(10, 5, 0), 1)],
    [_message(6, _t(10, 11, 1), _t(10, 0, 40), 99), _message(7, _t(10, 11, 2), _t(10, 10, 0), 2)],
]


def _run_batches(spark, start, batches):
    """Land each batch as a file and run the query to completion after each one."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint, out = f"{base}/landing", f"{base}/checkpoint", f"{base}/out"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{landing}/batch={i:04d}")
        stream = read_feed_stream(spark, landing)
        query = start(stream.drop("batch"), out, checkpoint)
        query.awaitTermination()
    messages = spark.createDataFrame([r for b in batches for r in b], FEED)
    return out, messages


def test_minute_windows_emit_once_with_late_rows_dropped(spark):
    def start(stream, out, checkpoint):
        return tables.start_minutes(stream, tables.provider_minutes(), out, checkpoint, AVAILABLE_NOW)

    out, messages = _run_batches(spark, start, BATCHES)
    got = spark.read.parquet(out).select("window_start", "txn_count", "total_amount").collect()
    assert sorted((r.window_start, r.txn_count, r.total_amount) for r in got) == [
        (_t(10, 0), 3, 60.0), (_t(10, 1), 1, 5.0), (_t(10, 5), 1, 1.0)]
    parsed = parse_sale_messages(messages, keep=("shard", "msg_offset", "arrival_time"))
    replayed = replay.minute_provider_metrics(parsed)
    stored = spark.read.parquet(out).select(*replayed.columns)
    assert_rows_match(stored.collect(), replayed.collect(), context="minute provider metrics")
    late = replay.late_messages(parsed).collect()
    assert [(r.provider_id, r.dropped_count) for r in late] == [("2", 1)]


def test_daily_counters_upsert_matches_replay(spark):
    rows = [r for b in BATCHES for r in b]
    day_two = [_message(20, _t(23, 59, 1), dt.datetime(2024, 1, 2, 0, 30), 7, client="c2"),
               _message(21, _t(23, 59, 2), _t(9, 0), 3, client="c2", tx="t1")]
    batches = BATCHES + [day_two]

    def start(stream, out, checkpoint):
        return tables.start_counters(stream, out, checkpoint, AVAILABLE_NOW)

    out, messages = _run_batches(spark, start, batches)
    parsed = parse_sale_messages(messages, keep=("shard", "msg_offset", "arrival_time"))
    replayed = replay.running_daily_counters(parsed, "1 hour")
    assert_rows_match(tables.read_counters(spark, out).collect(), replayed.collect(), context="daily counters")
    assert len(rows) + 2 == messages.count()


def test_alerts_and_points_stream(spark):
    big = [[_message(30, _t(11, 0, 1), _t(11, 0), 1000.0), _message(31, _t(11, 0, 2), _t(11, 0), 1000.01),
            _message(32, _t(11, 0, 3), _t(11, 0), 12345678.5, client=None),
            _message(33, _t(11, 0, 4), _t(11, 0), float("nan"))]]

    def start(stream, out, checkpoint):
        return live.start_alerts(parse_sale_messages(stream), out, checkpoint, 1000, AVAILABLE_NOW)

    out, _ = _run_batches(spark, start, big)
    got = sorted((r.msg_offset, r.message) for r in spark.read.parquet(out).collect())
    assert got == [(31, "Large transaction detected: client c1 - amount 1000.01"),
                   (32, "Large transaction detected: client null - amount 12345678.50")]
    points = transforms.large_sale_points(parse_sale_messages(spark.createDataFrame(big[0], FEED)), 10000)
    (point,) = points.collect()
    assert point.value == 12345678.5
    assert [tuple(d) for d in point.dimensions] == [("product_id", "PRODUCT_03"), ("client_id", None)]


def test_ingest_restarts_without_loss_or_repeats(spark):
    def start(stream, out, checkpoint):
        return live.start_ingest(stream, out, checkpoint, AVAILABLE_NOW)

    out, messages = _run_batches(spark, start, BATCHES)
    stored = spark.read.parquet(out)
    assert stored.count() == messages.count()
    assert stored.select("shard", "msg_offset").distinct().count() == messages.count()


def test_dedup_stream_remembers_ids_across_restarts(spark):
    repeated = [[_message(1, _t(9, 0, 1), _t(9, 0), 1, tx="a"), _message(2, _t(9, 0, 2), _t(9, 0), 1, tx="b")],
                [_message(3, _t(9, 1, 1), _t(9, 0), 1, tx="a"), _message(4, _t(9, 1, 2), _t(9, 0), 2, tx="c")],
                [_message(5, _t(9, 2, 1), _t(9, 0), 1, tx="b")]]

    def start(stream, out, checkpoint):
        return live.start_dedup_ingest(stream, out, checkpoint, AVAILABLE_NOW)

    out, _ = _run_batches(spark, start, repeated)
    got = sorted((r.transaction_id, r.msg_offset) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1), ("b", 2), ("c", 4)]


@pytest.mark.parametrize("lateness", ["1 minute", "5 minutes"])
def test_replay_keeps_windows_consistent(spark, sf0001, lateness):
    parsed = parse_sale_messages(read_table(spark, sf0001, "sale_feed"),
                                 keep=("shard", "msg_offset", "arrival_time"))
    minutes = replay.minute_provider_metrics(parsed, lateness)
    late = replay.late_messages(parsed, lateness)
    timed = parsed.where(F.col("event_time").isNotNull()).count()
    emitted = minutes.agg(F.sum("txn_count")).collect()[0][0] or 0
    dropped = late.agg(F.sum("dropped_count")).collect()[0][0] or 0
    assert emitted + dropped <= timed


def test_quarantine_stream_collects_faults(spark):
    broken = [[(0, 1, _t(12, 0, 1), None, b'{"transaction_id": "x", "provider_id": '),
               _message(2, _t(12, 0, 2), _t(12, 0), 3.0)],
              [(0, 3, _t(12, 1, 1), None,
                b'{"transaction_id": "y", "provider_id": "1", "product_id": "P", '
                b'"amount": "12.50", "client_id": "c", "timestamp": "2024-01-01T12:00:00Z"}')]]

    def start(stream, out, checkpoint):
        return live.start_quarantine(stream, out, checkpoint, AVAILABLE_NOW)

    out, _ = _run_batches(spark, start, broken)
    got = sorted((r.msg_offset, r.reason) for r in spark.read.parquet(out).collect())
    assert got == [(1, "not_json"), (3, "bad_amount")]


def test_dedup_stream_keeps_earliest_copy_within_a_batch(spark):
    same_batch = [[_message(9, _t(8, 0, 30), _t(8, 0), 1, tx="a"), _message(4, _t(8, 0, 10), _t(8, 0), 1, tx="a"),
                   _message(5, _t(8, 0, 10), _t(8, 0), 1, null_id=True)],
                  [_message(11, _t(8, 1, 5), _t(8, 0), 1, tx="a"), _message(12, _t(8, 1, 6), _t(8, 1), 2, tx="b")]]

    def start(stream, out, checkpoint):
        return live.start_dedup_ingest(stream, out, checkpoint, AVAILABLE_NOW)

    out, messages = _run_batches(spark, start, same_batch)
    got = sorted((r.transaction_id or "", r.msg_offset) for r in spark.read.parquet(out).collect())
    assert got == [("", 5), ("a", 4), ("b", 12)]


def test_dedup_stream_with_retention(spark):
    repeated = [[_message(1, _t(9, 0, 1), _t(9, 0), 1, tx="a"), _message(2, _t(9, 0, 2), _t(9, 0), 1, tx="b")],
                [_message(3, _t(9, 1, 1), _t(9, 0), 1, tx="a"), _message(4, _t(9, 1, 2), _t(9, 0), 2, tx="c")]]

    def start(stream, out, checkpoint):
        return live.start_dedup_ingest(stream, out, checkpoint, AVAILABLE_NOW, retention="1 day")

    out, _ = _run_batches(spark, start, repeated)
    got = sorted((r.transaction_id, r.msg_offset) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1), ("b", 2), ("c", 4)]


def test_freshness_stream_matches_batch_report(spark):
    from tallyline.operators.feed import feed_freshness
    from tallyline.sinks.writers import append_stream
    hours = [[_message(40 + i, _t(h, 5 + i), _t(h, 4 + i) if i else _t(h - 1, 0), 2.0) for i in range(3)]
             for h in (10, 11, 12, 14)]

    def start(stream, out, checkpoint):
        parsed = parse_sale_messages(stream, keep=("shard", "msg_offset", "arrival_time"))
        return append_stream(transforms.arrival_freshness(parsed), out, checkpoint, AVAILABLE_NOW)

    out, messages = _run_batches(spark, start, hours)
    batch = feed_freshness(parse_sale_messages(messages, keep=("shard", "msg_offset", "arrival_time")))
    closed = batch.where(F.col("arrival_hour") < F.lit(_t(14, 0)))
    stored = spark.read.parquet(out).select(*batch.columns)
    assert_rows_match(stored.collect(), closed.collect(), context="freshness")


def test_points_stream(spark):
    big = [[_message(50, _t(13, 0, 1), _t(13, 0), 20000.0), _message(51, _t(13, 0, 2), _t(13, 0), 10000.0)]]

    def start(stream, out, checkpoint):
        return live.start_points(parse_sale_messages(stream), out, checkpoint, 10000, AVAILABLE_NOW)

    out, _ = _run_batches(spark, start, big)
    (point,) = spark.read.parquet(out).collect()
    assert (point.msg_offset, point.metric, point.value) == (50, "large_transaction", 20000.0)


def test_dedup_stream_on_the_sample_feed_equals_first_arrivals(spark, sf0001):
    from tallyline.operators.feed import first_arrivals
    feed = read_table(spark, sf0001, "sale_feed")
    base = tempfile.mkdtemp(prefix="sample-dedup-")
    days = [r.d for r in feed.select(F.to_date("arrival_time").alias("d")).distinct().orderBy("d").collect()]
    for i, day in enumerate(days):
        (feed.where(F.to_date("arrival_time") == F.lit(day)).coalesce(1)
         .write.parquet(f"{base}/landing/batch={i:04d}"))
        stream = read_feed_stream(spark, f"{base}/landing").drop("batch")
        live.start_dedup_ingest(stream, f"{base}/raw", f"{base}/checkpoint", AVAILABLE_NOW).awaitTermination()
    expected = first_arrivals(parse_sale_messages(feed, keep=("shard", "msg_offset", "arrival_time")))
    stored = spark.read.parquet(f"{base}/raw").select(*expected.columns)
    assert_rows_match(stored.collect(), expected.collect(), context="sample dedup")


def test_any_pattern_of_stops_leaves_the_same_live_tables(spark, sf0001, tmp_path):
    """The feed arrives in pieces that cut arrival minutes in two; some runs find nothing new."""
    feed = read_table(spark, sf0001, "sale_feed").orderBy("arrival_time", "shard", "msg_offset").toPandas()
    whole = jobs.live_sale_tables(spark, sf0001, f"{tmp_path}/whole", f"{tmp_path}/whole-checkpoints").collect()
    cuts = sorted(random.Random(1).sample(range(len(feed)), 3))
    for start, end in zip([0, *cuts], [*cuts, len(feed)]):
        spark.createDataFrame(feed[start:end], table_schema("sale_feed")).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/sale_feed.parquet")
        for _ in range(1 + start % 2):
            pieces = jobs.live_sale_tables(spark, str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/checkpoints").collect()
    assert_rows_match(pieces, whole, context="progress")
    for name in jobs.LIVE_SCHEMAS:
        got, want = (jobs.live_table(spark, f"{tmp_path}/{folder}", name).collect() for folder in ("out", "whole"))
        assert_rows_match(got, want, context=name)
    parsed = parse_sale_messages(read_table(spark, sf0001, "sale_feed"), keep=("shard", "msg_offset", "arrival_time"))
    for name, expected in (("realtime_metrics", replay.minute_provider_metrics(parsed)),
                           ("client_minutes", replay.minute_client_metrics(parsed)),
                           ("daily_counters", replay.running_daily_counters(parsed))):
        assert_rows_match(jobs.live_table(spark, f"{tmp_path}/out", name).collect(), expected.collect(), context=name)


def test_a_replayed_batch_changes_no_live_table(spark, tmp_path):
    batches = [parse_sale_messages(spark.createDataFrame(rows, FEED), keep=("shard", "msg_offset", "arrival_time"))
               for rows in BATCHES]
    tables_after = []
    for numbers in ([0, 1, 2], [0, 0, 1, 2, 2]):
        place = f"{tmp_path}/{len(numbers)}"
        for number in numbers:
            tables.store_minutes(batches[number], number, tables.provider_minutes(), f"{place}/minutes", f"{place}/a", "1 minute")
            tables.store_counters(batches[number], number, f"{place}/counters", f"{place}/b", "1 hour")
        tables_after.append([sorted(map(str, df.collect())) for df in (
            spark.read.parquet(f"{place}/minutes").drop("batch"), tables.read_counters(spark, f"{place}/counters"))])
    assert tables_after[0] == tables_after[1] and all(tables_after[0])


def test_live_tables_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], FEED).write.parquet(f"{tmp_path}/sale_feed.parquet")
    rows = jobs.live_sale_tables(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and all((r.row_count, r.message_count, r.latest_time) == (0, 0, None) for r in rows)
