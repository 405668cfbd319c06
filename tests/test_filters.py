"""Row filters on dirty rows built here: cleaning, validity, days and id ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyline.operators import filters as flt

EVENTS = ("transaction_id STRING, provider_id STRING, product_id STRING, amount DOUBLE, "
          "client_id STRING, event_time TIMESTAMP")
T = dt.datetime(2026, 3, 16, 12, 0)


def test_clean_events_drops_each_fault(spark):
    rows = [("ok", "1", "P", 5.0, "c", T), ("zero", "1", "P", 0.0, "c", T), ("neg", "1", "P", -1.0, "c", T),
            ("null", "1", "P", None, "c", T), ("nan", "1", "P", float("nan"), "c", T),
            ("noprov", None, "P", 5.0, "c", T), ("noclient", "1", "P", 5.0, None, T),
            ("noproduct", "1", None, 5.0, "c", T), ("notime", "1", "P", 5.0, "c", None),
            ("empty", "1", "P", 5.0, "", T), ("space", "1", "P", 5.0, " 10001", T), ("ok", "1", "P", 5.0, "c", T)]
    kept = sorted(r.transaction_id for r in flt.clean_events(spark.createDataFrame(rows, EVENTS)).collect())
    assert kept == ["empty", "noproduct", "notime", "ok", "ok", "space"]


def test_validity_flags(spark):
    schema = ("transaction_id STRING, client_name STRING, product_id STRING, quantity BIGINT, "
              "amount DECIMAL(18,2), event_time TIMESTAMP")
    rows = [("1", "Juan Pérez", "P", 2, D("200.0"), T), ("2", "", "P", -1, D("0"), T),
            ("3", "   ", "P", 1, D("1"), T), ("4", None, "P", 1, D("1"), T), ("5", "Ana", "P", None, D("1"), T),
            ("6", "Ana", "P", 0, D("1"), T), ("7", "Ana", "P", 1, None, T), ("8", "Ana ", "P", 1, D("0.01"), T)]
    checked = flt.validate_transactions(spark.createDataFrame(rows, schema))
    flags = {r.transaction_id: r.is_valid for r in checked.collect()}
    assert flags == {"1": True, "2": False, "3": True, "4": False, "5": False, "6": False, "7": False, "8": True}


def test_day_and_ranges(spark):
    rows = [("a", "1", "P", 1.0, "c", dt.datetime(2026, 3, 16, 0, 0)),
            ("b", "1", "P", 1.0, "c", dt.datetime(2026, 3, 16, 23, 59, 59, 999999)),
            ("c", "1", "P", 1.0, "c", dt.datetime(2026, 3, 17, 0, 0)), ("d", "1", "P", 1.0, "c", None)]
    events = spark.createDataFrame(rows, EVENTS)
    assert sorted(r.transaction_id for r in flt.on_day(events, "2026-03-16").collect()) == ["a", "b"]
    assert flt.on_day(events, None).count() == 4
    picked = flt.between_times(events, "2026-03-16T00:00:00Z", "2026-03-17T00:00:00Z")
    assert sorted(r.transaction_id for r in picked.collect()) == ["b", "c"]


def test_adjoining_id_ranges_tile(spark):
    df = spark.range(0, 100).withColumnRenamed("id", "purchase_id")
    a = flt.between_ids(df, 10, 40).count() + flt.between_ids(df, 40, 70).count()
    assert a == flt.between_ids(df, 10, 70).count() == 60


def test_time_bucket_units(spark):
    import pytest
    from pyspark.sql import functions as F
    from tallyline.functions.columns import time_bucket
    df = spark.createDataFrame([(dt.datetime(2026, 3, 16, 12, 34, 56),)], "t TIMESTAMP")
    row = df.select(*[time_bucket(F.col("t"), u).alias(u) for u in ("minute", "hour", "day", "month")]).first()
    assert (row.minute, row.hour, row.day, row.month) == (
        dt.datetime(2026, 3, 16, 12, 34), dt.datetime(2026, 3, 16, 12), dt.datetime(2026, 3, 16),
        dt.datetime(2026, 3, 1))
    with pytest.raises(ValueError):
        time_bucket(F.col("t"), "week")
