"""End-to-end plans: the serving refresh writes every table and the daily export
plan writes exports and documents."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from tallyline.operators import events as ev
from tallyline.plans import serving
from tallyline.sources.tables import read_json_events, read_table
from tests.compare import assert_rows_match


def test_refreshing_a_day_twice_changes_no_table(spark, sf0001, tmp_path):
    events = read_table(spark, sf0001, "sale_log").withColumn(
        "provider_id", F.when(F.col("provider_id") == "3", "").when(F.col("provider_id") == "4", "01").otherwise(F.col("provider_id")))
    stored = []
    for day in ("2026-03-15", "2026-03-16", "2026-03-16"):
        paths = serving.refresh_serving_tables(spark, events, day, 2026, str(tmp_path), "serving_refresh")
        stored.append({name: spark.table(f"serving_refresh.{name}").collect() for name in paths})
    assert len(stored[0]) == 7 and all(stored[2].values())
    for name, rows in stored[2].items():
        assert_rows_match(rows, stored[1][name], context=name)
    days = ev.daily_metrics(events, "2026-03-15").unionByName(ev.daily_metrics(events, "2026-03-16"))
    for name, expected in (("daily_metrics", days), ("provider_metrics", ev.provider_monthly_metrics(events)),
                           ("api_weekly_trends", ev.typical_hours(ev.hourly_trends(events)))):
        table = spark.table(f"serving_refresh.{name}")
        assert dict(table.dtypes) == dict(expected.dtypes)
        assert_rows_match(table.select(*expected.columns).collect(), expected.collect(), context=name)
    pages = ev.provider_pages(*[spark.table(f"serving_refresh.api_{n}") for n in ("monthly_metrics", "weekly_trends", "top_clients")])
    assert {"", "01", "1"} <= {r.provider_id for r in pages.collect()}


def test_daily_export_plan_writes_exports_and_documents(spark, sf001):
    out = tempfile.mkdtemp(prefix="daily-")
    serving.run_daily_export(read_table(spark, sf001, "purchases"), read_table(spark, sf001, "buyers"),
                             read_table(spark, sf001, "product_owners"), "2026-03-31",
                             f"{out}/exports", f"{out}/documents")
    export_folders = glob.glob(f"{out}/exports/run_date=2026-03-31/provider_id=*")
    document_folders = glob.glob(f"{out}/documents/run_date=2026-03-31/provider_id=*")
    assert export_folders and len(export_folders) == len(document_folders)


def test_json_events_round_trip(spark, sf0001):
    path = tempfile.mkdtemp(prefix="json-events-") + "/events"
    events = read_table(spark, sf0001, "sale_log")
    events.withColumnRenamed("event_time", "timestamp").write.json(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    assert_rows_match(read_json_events(spark, path).collect(), events.collect(), context="json events")
