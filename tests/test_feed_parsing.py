"""Typed parsing and fault triage of sale messages, on payloads built here
(made up for the test, including deliberately broken ones)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tallyline.operators.feed import unparsable_messages
from tallyline.sources.feed import parse_sale_messages

GOOD = ('{"transaction_id": "t1", "provider_id": "2", "product_id": "PRODUCT_03", '
        '"amount": 12.50, "client_id": " 10001", "timestamp": "2026-03-29T00:00:46.049Z"}')
CASES = [
    (1, GOOD),
    (2, GOOD.replace("12.50", '"12.50"')),
    (3, GOOD.replace("12.50", '"NaN"')),
    (4, GOOD.replace('"2026-03-29T00:00:46.049Z"', '"2026-03-29T00:00:46.049+00:00"')
        .replace('}', ', "note": "extra text"}')),
    (5, GOOD[:60]),
    (6, '[1, 2, 3]'),
    (7, GOOD.replace('"client_id": " 10001", ', '')),
    (8, GOOD.replace('" 10001"', 'null')),
    (9, GOOD.replace('"2026-03-29T00:00:46.049Z"', '"yesterday"')),
    (10, GOOD.replace('" 10001"', '10001')),
]


def _messages(spark):
    rows = [(0, off, dt.datetime(2026, 3, 29), None, p.encode("utf-8")) for off, p in CASES]
    return spark.createDataFrame(
        rows, "shard INT, msg_offset BIGINT, arrival_time TIMESTAMP, msg_key BINARY, payload BINARY")


def test_parse_types_and_faults(spark):
    parsed = {r.msg_offset: r for r in parse_sale_messages(_messages(spark)).collect()}
    first = parsed[1]
    assert (first.transaction_id, first.amount, first.client_id) == ("t1", 12.5, " 10001")
    assert first.event_time == dt.datetime(2026, 3, 29, 0, 0, 46, 49000)
    assert parsed[2].amount is None and parsed[2].provider_id == "2"
    assert math.isnan(parsed[3].amount)
    assert parsed[4].event_time == first.event_time and parsed[4].amount == 12.5
    for off in (5, 6):
        assert all(parsed[off][c] is None for c in
                   ("transaction_id", "provider_id", "product_id", "amount", "client_id", "event_time"))
    assert parsed[7].client_id is None and parsed[8].client_id is None
    assert parsed[9].event_time is None and parsed[9].amount == 12.5
    assert parsed[10].client_id is None


def test_fault_reasons(spark):
    reasons = {r.msg_offset: r.reason for r in unparsable_messages(_messages(spark)).collect()}
    assert reasons == {2: "bad_amount", 3: "bad_amount", 5: "not_json", 6: "not_json",
                       7: "missing_field", 9: "bad_timestamp"}


def test_parse_counts_every_message(spark, sf001):
    from tallyline.sources.tables import read_table
    feed = read_table(spark, sf001, "sale_feed")
    parsed = parse_sale_messages(feed)
    assert parsed.count() == feed.count()
    assert parsed.select("shard", "msg_offset").distinct().count() == feed.count()
    assert parsed.where(F.col("event_time").isNull()).count() < feed.count() // 10
