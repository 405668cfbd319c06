"""End-to-end plans: the daily provider export, the refresh of the metric and
serving tables from raw sale events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import events as ev
from tallyline.operators import providers as prov
from tallyline.operators.filters import clean_events
from tallyline.sinks import writers


def run_daily_export(purchases: DataFrame, buyers: DataFrame, product_owners: DataFrame,
                     as_of: dt.date | str, out: str, documents: str | None = None) -> None:
    """All providers' daily exports in one job: JSON lines per provider and run
    date, and optionally one report document per provider and run date."""
    rows = prov.daily_export_rows(purchases, buyers, product_owners, as_of)
    writers.export_run(rows, out, str(as_of))
    if documents:
        reports = prov.provider_reports(rows)
        doc = F.to_json(F.struct("provider_id", "run_date", "row_count", "report_rows"),
                        {"ignoreNullFields": "false"})
        writers.export_run(reports.select("provider_id", "run_date", doc.alias("value")), documents, str(as_of), fmt="text")


def refresh_serving_tables(spark: SparkSession, events: DataFrame, day: dt.date | str, year: int,
                           out: str, database: str, top_n: int = 10) -> dict[str, str]:
    """Raw sale events → metric tables → serving tables, under ``out`` and by name in a catalog database.

    ``day`` is merged into the daily metrics, whose other days stay; the other six tables are
    replaced. The serving tables are built from the stored metric tables. Every table is
    written in few large files. Running a day again changes nothing. No table has a folder
    for each provider here, as folder names can't tell an empty provider from none.
    """
    paths: dict[str, str] = {}

    def store(df: DataFrame, name: str) -> DataFrame:
        paths[name] = f"{out}/{name}"
        writers.replace_table(df.hint("rebalance"), paths[name])
        writers.register_table(spark, database, name, paths[name], df.schema)
        return writers.read_back(spark, paths[name], df.schema)

    merge_daily_metrics(spark, events, day, f"{out}/daily_metrics", database, ["event_date"])
    paths["daily_metrics"] = f"{out}/daily_metrics"
    store(ev.provider_leaderboard(events, day), "top_clients")
    store(ev.top_clients_per_provider(events, day, top_n), "api_top_clients")
    cleaned = clean_events(events)  # each of the two scans reads only the columns it needs
    monthly = store(ev.provider_monthly_metrics(cleaned), "provider_metrics")
    trends = store(ev.hourly_trends(cleaned), "hourly_trends")
    store(ev.provider_year_summary(monthly, year), "api_monthly_metrics")
    store(ev.typical_hours(trends), "api_weekly_trends")
    return paths


def merge_daily_metrics(spark: SparkSession, events: DataFrame, day: dt.date | str, table: str, database: str,
                        partition_by: Sequence[str] = ("event_date", "provider_id")) -> DataFrame:
    """Merge one day's metrics into the table of all days, by date, provider and client, and return that table."""
    rows = ev.daily_metrics(events, day)
    writers.upsert_table(spark, rows, table, ["event_date", "provider_id", "client_id"], partition_by)
    writers.register_table(spark, database, "daily_metrics", table, rows.schema, partition_by)
    return writers.read_back(spark, table, rows.schema)
