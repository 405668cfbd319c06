"""The jobs of the service, each a function of ``(spark, root, **parameters)``.

``root`` is the folder holding the input tables as ``<name>.parquet``. Jobs that
publish data write it under the session's shared work folder (see
``tallyline.session.work_dir``) and return what they read back, so the result
is the stored output. Defaults are those of the daily schedule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyline.functions import messages
from tallyline.operators import audits
from tallyline.operators import events as ev
from tallyline.operators import feed as fd
from tallyline.operators import filters as flt
from tallyline.operators import operations as ops
from tallyline.operators import providers as prov
from tallyline.operators import purchases as pur
from tallyline.operators import quality, relational, replay
from tallyline.operators import retention as client_returns
from tallyline.schemas import table_schema
from tallyline.session import fresh_dir, use_utc
from tallyline.plans import serving
from tallyline.sinks import writers
from tallyline.sinks.publishing import publish_sales
from tallyline.sources.feed import parse_sale_messages, read_feed_stream
from tallyline.sources.split_read import read_split
from tallyline.sources.tables import read_purchases_since, read_table, table_path
from tallyline.streaming import jobs as live
from tallyline.streaming import tables, transforms

AS_OF = "2026-03-31"
EVENT_DAY = "2026-03-16"
PURCHASE_DAY = "2026-03-30"
LEDGER_DAY = "2026-03-30"
COUNTER_DAY = "2026-03-30"
OWNED_PRODUCTS = tuple(f"PRODUCT_{i:02d}" for i in range(1, 15))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    feed = _t(spark, root, "sale_feed")
    return parse_sale_messages(feed, keep=("shard", "msg_offset", "arrival_time"))


# ---------------------------------------------------------------- daily exports

def daily_provider_export(spark: SparkSession, root: str, as_of: str = AS_OF,
                          out: str | None = None) -> DataFrame:
    """Every provider's daily client report in one job, written as JSON lines in a
    folder per provider and run date (a rerun replaces only that run date)."""
    rows = prov.daily_export_rows(_t(spark, root, "purchases"), _t(spark, root, "buyers"),
                                  _t(spark, root, "product_owners"), as_of)
    out = out or fresh_dir(spark, "daily_provider_export")
    writers.export_run(rows, out, as_of)
    back = writers.read_back(spark, out, rows.schema, fmt="json")
    return back.where(F.col("run_date") == F.lit(as_of).cast("date"))


def provider_day_documents(spark: SparkSession, root: str, as_of: str = AS_OF,
                           out: str | None = None) -> DataFrame:
    """One JSON document per provider and run date holding its sorted export rows. A
    rerun into the same ``out`` replaces that run date's documents."""
    rows = prov.daily_export_rows(_t(spark, root, "purchases"), _t(spark, root, "buyers"),
                                  _t(spark, root, "product_owners"), as_of)
    reports = prov.provider_reports(rows)
    out = out or fresh_dir(spark, "provider_day_documents")
    doc = F.to_json(F.struct("provider_id", "run_date", "row_count", "report_rows"),
                    {"ignoreNullFields": "false"})
    writers.export_run(reports.select("provider_id", "run_date", doc.alias("value")), out, as_of, fmt="text")
    stored = spark.read.schema("value string").text(f"{out}/run_date={as_of}").select(F.from_json("value", reports.schema).alias("d")).select("d.*")
    return stored.select("provider_id", "run_date", "row_count", "report_rows")


def backfill_provider_exports(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                              last_day: str = "2026-03-31", out: str | None = None) -> DataFrame:
    """The exact-day export for every day of a range, one folder per provider and day.
    A rerun into the same ``out`` replaces the range's days, also those without rows now."""
    rows = prov.backfill_rows(_t(spark, root, "purchases"), _t(spark, root, "product_owners"),
                              first_day, last_day)
    new = fresh_dir(spark, "backfill_provider_exports")
    writers.export_json(rows, new, ["run_date", "provider_id"])
    stored = writers.read_back(spark, new, rows.schema, fmt="json")
    if out is None:
        return stored
    first = dt.date.fromisoformat(first_day)
    for k in range((dt.date.fromisoformat(last_day) - first).days + 1):
        day = first + dt.timedelta(days=k)
        writers.export_run(stored.where(F.col("run_date") == F.lit(day)), out, day.isoformat())
    back = writers.read_back(spark, out, rows.schema, fmt="json")
    return back.where(F.col("run_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def export_reconciliation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Run the daily export, read it back and balance it against the source."""
    exported = daily_provider_export(spark, root, as_of)
    return prov.export_reconciliation(exported, _t(spark, root, "purchases"), _t(spark, root, "buyers"),
                                      _t(spark, root, "product_owners"), as_of)


def run_daily_batch(spark: SparkSession, root: str, as_of: str = AS_OF, run_time: str = "2026-04-01T00:00:00Z",
                    out: str | None = None) -> DataFrame:
    """Export every provider's sales, check each export against its source, and return the job ledger.

    The ledger, the exports and a notification for each provider are stored under ``out``. A
    provider whose export does not balance gets an error entry; the others are not held up.
    """
    out = out or fresh_dir(spark, "daily_batch")
    exported = daily_provider_export(spark, root, as_of, f"{out}/exports")
    reconciled = prov.export_reconciliation(exported, _t(spark, root, "purchases"), _t(spark, root, "buyers"),
                                            _t(spark, root, "product_owners"), as_of)
    runs = ops.export_runs(exported, reconciled, run_time).persist()  # one row for each provider
    ledger = job_ledger_latest(spark, root, f"{out}/ledger")
    writers.upsert_small_table(spark, runs, f"{out}/ledger", "job_name", ["last_run_time"])
    writers.store_notifications(spark, runs, "job_name", "last_run_time", f"{out}/notifications")
    runs.unpersist()
    return writers.read_back(spark, f"{out}/ledger", ledger.schema).drop("run_id")


def restate_provider_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair misspelled products of past purchases, export the affected days again and return the rows that changed.

    The repaired purchases are stored under ``out``; the purchases table stays as it is. Only
    export folders of affected days and providers are replaced.
    """
    out = out or fresh_dir(spark, "restated")
    misspelled = unexported_purchases(spark, root).where("reason = 'misspelled_product'")
    repaired = misspelled.select("purchase_id", "provider_id", F.col("likely_product").alias("product"),
                                 F.col("product").alias("stored_product"), "buyer_id", "purchase_date", "amount")
    writers.replace_table(repaired, f"{out}/repaired_purchases")
    rows = prov.restated_rows(_t(spark, root, "purchases"), writers.read_back(spark, f"{out}/repaired_purchases", repaired.schema),
                              _t(spark, root, "buyers"), _t(spark, root, "product_owners"))
    writers.replace_table(rows, f"{out}/restated_rows")
    rows = writers.read_back(spark, f"{out}/restated_rows", rows.schema)
    writers.export_json(rows.drop("old_txns", "old_total"), f"{out}/exports", ["purchase_date", "provider_id"])
    return rows.where("txn_count <> old_txns").select(
        "provider_id", "product", "buyer_id", "purchase_date", "old_txns", "old_total",
        F.col("txn_count").alias("new_txns"), F.col("total_amount").alias("new_total"))


def unified_provider_metrics(spark: SparkSession, root: str, today: str = AS_OF, lateness: str = "1 hour",
                             table: str | None = None) -> DataFrame:
    """One serving table of sales per provider, client and day: closed days from the store, ``today`` from the live feed.

    Each source has its own part of the table, which is replaced whole. So a day's live rows
    are gone once it has closed and the store's have come.
    """
    table = table or fresh_dir(spark, "unified_metrics")
    accepted = replay.accepted(_parsed_feed(spark, root), lateness, "day")
    stored, live_rows = prov.live_and_stored_metrics(_t(spark, root, "store_sales"), accepted, _t(spark, root, "buyers"),
                                                     _t(spark, root, "product_owners"), today)
    writers.replace_table(stored, f"{table}/source=batch")
    writers.replace_table(live_rows, f"{table}/source=live")
    return writers.read_back(spark, table, stored.withColumn("source", F.lit("batch")).schema)


def export_sales_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Purchases as Parquet partitioned by product, then purchase date."""
    purchases = _t(spark, root, "purchases")
    out = fresh_dir(spark, "export_sales_parquet")
    writers.export_parquet(purchases, out, ["product", "purchase_date"])
    return writers.read_back(spark, out, purchases.schema)


def compact_metric_table(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """A compacted copy of the sale log at a new location."""
    out = fresh_dir(spark, "compact_metric_table")
    schema = table_schema("sale_log")
    use_utc(spark)
    writers.compact_table(spark, f"{root.rstrip('/')}/sale_log.parquet", out, schema, rows_per_file)
    return writers.read_back(spark, out, schema)


# ------------------------------------------------------------- client analytics

def daily_client_report(spark, root, as_of: str = AS_OF):
    """Since the day before ``as_of``: per product, buyer and day, the buyer's names, count and total."""
    return pur.daily_client_report(_t(spark, root, "purchases"), _t(spark, root, "buyers"), as_of)


def daily_client_totals(spark, root, as_of: str = AS_OF, products: Sequence[str] = OWNED_PRODUCTS):
    """Since the day before ``as_of``, for the listed products: count and total per
    buyer, product and day, totals as floats rounded to cents."""
    return pur.daily_client_totals(_t(spark, root, "purchases"), as_of, products)


def day_client_product_totals(spark, root, day: str = PURCHASE_DAY):
    """For exactly one day: count and total per buyer and product."""
    return pur.day_totals(_t(spark, root, "purchases"), day)


def product_transactions(spark, root, product: str = "PRODUCT_03", day: str | None = None):
    """For one product (and optionally one day): per buyer id, full name, count and total."""
    return pur.product_transactions(_t(spark, root, "purchases"), _t(spark, root, "buyers"), product, day)


def average_ticket(spark, root, as_of: str = AS_OF, months: int = 12):
    """One row: the number of purchases over the trailing months and their mean amount."""
    return pur.average_ticket(_t(spark, root, "purchases"), as_of, months)


def client_average_ticket(spark, root, as_of: str = AS_OF, months: int = 12):
    """Per buyer over the trailing months: names and mean purchase amount."""
    return pur.client_average_ticket(_t(spark, root, "purchases"), _t(spark, root, "buyers"), as_of, months)


def client_totals(spark, root):
    """All-time total per buyer id with the full name; namesakes stay apart."""
    return pur.client_totals(_t(spark, root, "purchases"), _t(spark, root, "buyers"))


def client_retention(spark, root):
    """Per provider and month of first purchase: how many clients buy again in each later month."""
    return client_returns.client_retention(_t(spark, root, "purchases"), _t(spark, root, "product_owners"))


def monthly_average_sale(spark, root):
    """Mean single purchase per calendar month, in month order."""
    return pur.monthly_average(_t(spark, root, "purchases"))


def clients_above_average(spark, root):
    """Buyers whose all-time total is above the mean single purchase."""
    return pur.clients_above_average(_t(spark, root, "purchases"), _t(spark, root, "buyers"), "sale")


def clients_above_client_average(spark, root):
    """Buyers whose all-time total is above the mean buyer total."""
    return pur.clients_above_average(_t(spark, root, "purchases"), _t(spark, root, "buyers"), "client")


def client_metrics(spark, root, buyer_id: int = 10001, product: str | None = None, day: str | None = None):
    """Count and total of one buyer's purchases, optionally for one product and day."""
    return pur.client_metrics(_t(spark, root, "purchases"), buyer_id, product, day)


def product_metrics(spark, root, product: str = "PRODUCT_03", day: str | None = None):
    """Count and total of one product's purchases, optionally for one day."""
    return pur.product_metrics(_t(spark, root, "purchases"), product, day)


def top_clients(spark, root, as_of: str = AS_OF, months: int = 6, limit: int = 5):
    """The ``limit`` (1 to 100) buyers with the highest totals over the trailing months."""
    return pur.top_clients(_t(spark, root, "purchases"), _t(spark, root, "buyers"), as_of, months, limit)


def client_ranking(spark, root, as_of: str = AS_OF, months: int = 12):
    """Every buying buyer with its trailing-year total and competition rank."""
    return pur.client_ranking(_t(spark, root, "purchases"), _t(spark, root, "buyers"), as_of, months)


def buyer_full_names(spark, root):
    """Each buyer with its full name, as stored."""
    return pur.buyer_full_names(_t(spark, root, "buyers"))


def batch_totals(spark, root):
    """One row of checkout totals: count, amount and quantity; zeros on no rows."""
    return pur.batch_totals(_t(spark, root, "checkout_txns"))


def totals_by_name(spark, root):
    """Checkout total per client name, namesakes merged."""
    return pur.totals_by_name(_t(spark, root, "checkout_txns"))


def validate_checkout_txns(spark, root):
    """Every checkout transaction with its validity flag."""
    return flt.validate_transactions(_t(spark, root, "checkout_txns"))


# ------------------------------------------------------------ scans and filters

def purchases_since(spark, root, since: str | None = "2026-01-01"):
    """Purchases from a start date on, the date pushed into the scan."""
    use_utc(spark)
    return read_purchases_since(spark, root, since)


def read_purchases_split(spark, root, splits: int = 16):
    """The purchases store read as ``splits`` ranges of purchase_id. A database is
    read with ``tallyline.sources.split_read.read_jdbc_split``; the Parquet copy
    under ``root`` is scanned once and dealt out by range."""
    return read_split(_t(spark, root, "purchases"), "purchase_id", splits)


def sales_in_range(spark, root, after_id: int = 0, until_id: int = 250_000):
    """Purchases with after_id < purchase_id <= until_id, so adjoining polls tile."""
    return flt.between_ids(_t(spark, root, "purchases"), after_id, until_id)


def provider_sales(spark, root, provider_id: str = "2"):
    """The purchases of one provider's own products."""
    return flt.for_provider(_t(spark, root, "purchases"), provider_id, _t(spark, root, "product_owners"))


def sales_on_day(spark, root, day: str | None = EVENT_DAY):
    """Sale events of one UTC day, or all of them when no day is given."""
    return flt.on_day(_t(spark, root, "sale_log"), day)


def sales_trailing_period(spark, root, as_of: str = AS_OF, months: int | None = 6, days: int | None = None):
    """Purchases in a trailing period of months (clamped to month end) or days."""
    return flt.trailing(_t(spark, root, "purchases"), as_of, months=months if days is None else None,
                        days=days)


def clean_sale_events(spark, root):
    """Sale events with a positive amount, a provider and a client."""
    return flt.clean_events(_t(spark, root, "sale_log"))


def sale_calendar_parts(spark, root):
    """Sale events with hour, weekday (Sunday = 1), month and year in UTC."""
    return ev.with_calendar(_t(spark, root, "sale_log"))


# -------------------------------------------------------- joins and data quality

def _purchases_joined(spark, root, how: str, hot_fraction: float | None):
    """Purchases joined to buyers, optionally splitting hot buyers to a broadcast."""
    purchases, buyers = _t(spark, root, "purchases"), _t(spark, root, "buyers")
    if hot_fraction:
        return relational.join_split_hot(purchases, buyers, "buyer_id", how, hot_fraction)
    join = relational.join_inner if how == "inner" else relational.join_left
    return join(purchases, buyers, "buyer_id")


def purchases_with_buyers(spark, root, hot_fraction: float | None = None):
    """Purchases with their buyer's names. Adaptive execution splits a hot buyer;
    ``hot_fraction`` sends buyers holding that share of purchases to a broadcast
    join instead."""
    return _purchases_joined(spark, root, "inner", hot_fraction) \
        .select("purchase_id", "buyer_id", "product", "purchase_date", "amount", "first_name", "last_name")


def purchases_left_buyers(spark, root, hot_fraction: float | None = None):
    """Every purchase with its buyer's names, null where no buyer row matches."""
    return _purchases_joined(spark, root, "left", hot_fraction) \
        .select("purchase_id", "buyer_id", "product", "purchase_date", "amount", "first_name", "last_name")


def purchases_full_buyers(spark, root):
    """Purchases and buyers matched on buyer id, unmatched rows of both sides kept."""
    full = relational.join_full(_t(spark, root, "purchases"), _t(spark, root, "buyers"),
                                "buyer_id", "buyer_id", "buyer_key")
    return full.select("purchase_id", "buyer_id", "product", "purchase_date", "amount", "first_name",
                       "last_name", "buyer_key")


def buyer_constraint_violations(spark, root):
    """Buyers breaking the client table's rules, one row per buyer and rule."""
    return quality.buyer_violations(_t(spark, root, "buyers"))


def purchase_constraint_violations(spark, root):
    """Purchases breaking the sales store's rules, one row per purchase and rule."""
    return quality.purchase_violations(_t(spark, root, "purchases"), _t(spark, root, "buyers"))


def buyer_name_quality(spark, root):
    """Every buyer with cleaned names, faults in the stored ones and the number of namesakes."""
    return quality.buyer_name_quality(_t(spark, root, "buyers"))


def department_average_salary(spark, root):
    """Mean salary per department, with its name."""
    means = relational.average_by_dimension(_t(spark, root, "staff"), _t(spark, root, "departments"),
                                            "department_id", "salary", "avg_salary")
    return means.select("department_id", "dept_name", "avg_salary")


def average_salary_above_floor(spark, root, floor: float = 50000):
    """Per department, the mean of only the salaries above a floor."""
    return relational.average_where(_t(spark, root, "staff"), "department_id", "salary", floor, "avg_salary")


def departments_above_floor(spark, root, floor: float = 45000):
    """Departments whose mean salary is above a floor."""
    return relational.average_having(_t(spark, root, "staff"), "department_id", "salary", floor, "avg_salary")


# ------------------------------------------------------- sale event analytics

def daily_event_metrics(spark, root, day: str = EVENT_DAY):
    """For one UTC day of uncleaned sale events: count, total and mean per provider and client."""
    return ev.daily_metrics(_t(spark, root, "sale_log"), day)


def daily_metrics_upsert(spark, root, day: str = EVENT_DAY, table: str | None = None, database: str = "sale_metrics"):
    """Merge one day's metrics into the daily metrics table (partitioned by date and provider,
    keyed by date, provider and client), which a catalog database lists, and return that day."""
    stored = serving.merge_daily_metrics(spark, _t(spark, root, "sale_log"), day, table or fresh_dir(spark, "daily_metrics"), database)
    return stored.where(F.col("event_date") == F.lit(day).cast("date"))


def refresh_serving_tables(spark, root, day: str = EVENT_DAY, out: str | None = None, database: str = "sale_serving"):
    """Refresh all metric and serving tables for a day, and return each provider's page as the API reads it."""
    events = _t(spark, root, "sale_log")
    serving.refresh_serving_tables(spark, events, day, dt.date.fromisoformat(day).year, out or fresh_dir(spark, "serving"), database)
    return ev.provider_pages(*[spark.table(f"`{database}`.{name}") for name in ("api_monthly_metrics", "api_weekly_trends", "api_top_clients")])


def standard_event_metrics(spark, root, by: Sequence[str] = ("provider_id", "product_id")):
    """Count, total, mean and distinct clients of cleaned sale events for any keys."""
    return ev.events_by(_t(spark, root, "sale_log"), by)


def provider_monthly_metrics(spark, root, table: str | None = None):
    """Replace the monthly metric table (partitioned by provider): cleaned-event
    measures per provider, product, year and month."""
    monthly = ev.provider_monthly_metrics(_t(spark, root, "sale_log"))
    table = table or fresh_dir(spark, "provider_monthly_metrics")
    writers.replace_table(monthly, table, ["provider_id"])
    return writers.read_back(spark, table, monthly.schema)


def hourly_trends(spark, root, table: str | None = None):
    """Replace the hourly trends table: mean amount and count per provider, hour and
    weekday."""
    trends = ev.hourly_trends(_t(spark, root, "sale_log"))
    table = table or fresh_dir(spark, "hourly_trends")
    writers.replace_table(trends, table)
    return writers.read_back(spark, table, trends.schema)


def provider_year_summary(spark, root, year: int = 2026, table: str | None = None):
    """Replace the monthly serving table: per provider, one year's sums and means of
    the monthly rows."""
    in_year = (F.col("event_time") >= F.lit(f"{year}-01-01").cast("timestamp")) & (
        F.col("event_time") < F.lit(f"{year + 1}-01-01").cast("timestamp"))
    summary = ev.provider_year_summary(ev.provider_monthly_metrics(_t(spark, root, "sale_log").where(in_year)), year)
    table = table or fresh_dir(spark, "provider_year_summary")
    writers.replace_table(summary, table)
    return writers.read_back(spark, table, summary.schema)


def typical_hours(spark, root, table: str | None = None):
    """Replace the weekly-trend serving table: per provider and hour, means over the
    weekdays present."""
    hours = ev.typical_hours(ev.hourly_trends(_t(spark, root, "sale_log")))
    table = table or fresh_dir(spark, "typical_hours")
    writers.replace_table(hours, table)
    return writers.read_back(spark, table, hours.schema)


def provider_week_trends(spark, root, as_of: str = AS_OF, days: int = 7, table: str | None = None):
    """Serving table of hourly trends over the last week before ``as_of``."""
    trends = ev.recent_hourly_trends(_t(spark, root, "sale_log"), as_of, days)
    table = table or fresh_dir(spark, "provider_week_trends")
    writers.replace_table(trends, table)
    return writers.read_back(spark, table, trends.schema)


def provider_leaderboard(spark, root, day: str = EVENT_DAY):
    """One day's total per provider and client, best first within each provider."""
    return ev.provider_leaderboard(_t(spark, root, "sale_log"), day)


def top_clients_per_provider(spark, root, day: str = EVENT_DAY, n: int = 10, table: str | None = None):
    """Replace the top-clients serving table: each provider's ``n`` best clients of
    one day."""
    top = ev.top_clients_per_provider(_t(spark, root, "sale_log"), day, n)
    table = table or fresh_dir(spark, "top_clients_per_provider")
    writers.replace_table(top, table)
    return writers.read_back(spark, table, top.schema)


def metric_keys(spark, root):
    """The key-value serving key of every sale event."""
    return ev.metric_keys(_t(spark, root, "sale_log"))


def split_metric_keys(spark, root):
    """Distinct serving keys split back into client, product and date."""
    return ev.split_metric_keys(ev.metric_keys(_t(spark, root, "sale_log")))


def duplicate_sale_events(spark, root):
    """Transaction ids logged more than once, telling redeliveries from corrections."""
    return ev.duplicate_events(_t(spark, root, "sale_log"))


def approx_distinct_clients(spark, root, rsd: float = 0.02):
    """Estimated distinct clients per provider and UTC day, with exact row counts."""
    return ev.approx_distinct_clients(_t(spark, root, "sale_log"), rsd)


def publish_new_sales(spark, root, after: str = "2026-03-15T00:00:00Z",
                      until: str = "2026-03-15T01:00:00Z", out: str | None = None):
    """Sale log rows with after < event_time <= until as keyed JSON messages in a folder
    sink. Each sale is published there once, also when ranges overlap."""
    return publish_sales(_t(spark, root, "sale_log"), after, until, out or fresh_dir(spark, "published_sales"))


def encode_sale_messages(spark, root):
    """Purchases as JSON sale messages that parse back to the same values."""
    return _t(spark, root, "purchases").select("purchase_id", messages.purchase_message().alias("payload"))


# ------------------------------------------------------------ operations

def success_rate(spark, root):
    """Per job: runs, failed runs and success rate in percent."""
    return ops.success_rate(_t(spark, root, "job_runs"))


def request_metrics(spark, root):
    """Requests per endpoint and status code, with each endpoint's count and mean latency."""
    return ops.request_metrics(_t(spark, root, "api_requests"))


def run_durations(spark, root):
    """Per job: timed runs, mean and longest seconds."""
    return ops.run_durations(_t(spark, root, "job_runs"))


def error_counts(spark, root):
    """Failed runs per error type."""
    return ops.error_counts(_t(spark, root, "job_runs"))


def evaluate_alarms(spark, root, points: str | None = None):
    """Periods that end a run of consecutive breaches of an alarm rule, over the metric points
    or those of a stored table such as ``log_metric_points`` writes."""
    watched = writers.read_back(spark, points, table_schema("metric_points")) if points else _t(spark, root, "metric_points")
    use_utc(spark)
    return ops.evaluate_alarms(watched, _t(spark, root, "alarm_rules"))


def incident_report(spark, root, out: str | None = None):
    """Incidents that the fired alarms make up, with the failed jobs and API errors within each.
    They and one notification for each are stored under ``out``."""
    found = ops.incidents(_t(spark, root, "metric_points"), _t(spark, root, "alarm_rules"), _t(spark, root, "job_runs"),
                          _t(spark, root, "api_requests"))
    out = out or fresh_dir(spark, "incidents")
    writers.replace_table(found, f"{out}/incidents")
    stored = writers.read_back(spark, f"{out}/incidents", found.schema)
    writers.store_notifications(spark, stored, "start_time", "end_time", f"{out}/notifications")
    return stored


def log_metric_points(spark, root, table: str | None = None):
    """Store metric points of the job and request logs where the alarms can read them."""
    points = ops.log_metric_points(_t(spark, root, "job_runs"), _t(spark, root, "api_requests"))
    table = table or fresh_dir(spark, "log_metric_points")
    writers.replace_table(points, table)
    return writers.read_back(spark, table, points.schema)


def job_ledger_latest(spark, root, ledger: str | None = None):
    """Upsert the latest run of every job into the job ledger and return it."""
    latest = ops.latest_runs(_t(spark, root, "job_runs"))
    ledger = ledger or fresh_dir(spark, "job_ledger")
    writers.upsert_small_table(spark, latest, ledger, "job_name", ["last_run_time", "run_id"])
    return writers.read_back(spark, ledger, latest.schema)


def fresh_jobs(spark, root, as_of: str = LEDGER_DAY):
    """Jobs whose latest run succeeded on a given day, with their record counts."""
    return ops.fresh_jobs(ops.latest_runs(_t(spark, root, "job_runs")), as_of)


def approx_latency_percentiles(spark, root, accuracy: int = 10_000):
    """Approximate median, 95th and 99th percentile latency per endpoint and hour."""
    return ops.latency_percentiles(_t(spark, root, "api_requests"), accuracy)


# ------------------------------------------------------------ the sale feed

def parse_feed_batch(spark, root):
    """Every feed message with the typed sale fields, read as one batch."""
    return parse_sale_messages(_t(spark, root, "sale_feed"))


# The live tables and their declared schemas.
LIVE_SCHEMAS = {
    "raw_sales": "raw_sales", "realtime_metrics": "provider_minutes", "client_minutes": "client_minutes",
    "daily_counters": "daily_counters", "alerts": "alerts", "sale_points": "sale_points", "quarantine": "quarantine",
}


def live_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of the live tables under ``out``, as it is now; empty when nothing has arrived for it."""
    if name == "daily_counters":
        return tables.read_counters(spark, f"{out}/{name}")
    return writers.read_back(spark, f"{out}/{name}", table_schema(LIVE_SCHEMAS[name]))


def _drained(spark: SparkSession, root: str, start: Callable[..., StreamingQuery], schema: StructType,
             out: str | None, checkpoint: str | None) -> DataFrame:
    """Run a live job over the stored feed until nothing is left, and return its table.

    A rerun with the same ``out`` and ``checkpoint`` adds only what arrived since.
    """
    base = fresh_dir(spark, "live")
    out, checkpoint = out or f"{base}/table", checkpoint or f"{base}/_checkpoint"
    use_utc(spark)
    messages = read_feed_stream(spark, table_path(root, "sale_feed"))
    start(messages, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    return writers.read_back(spark, out, schema)


def ingest_sale_feed(spark, root, out: str | None = None, checkpoint: str | None = None):
    """Stream the feed into the typed raw sale table and return the table."""
    return _drained(spark, root, live.start_ingest, parse_sale_messages(_t(spark, root, "sale_feed")).schema,
                    out, checkpoint)


def dedup_sale_stream(spark, root, out: str | None = None, checkpoint: str | None = None):
    """Stream the first arrival of every transaction id in the feed, and all messages
    without an id, into the deduplicated raw table and return the table."""
    return _drained(spark, root, live.start_dedup_ingest, fd.first_arrivals(_parsed_feed(spark, root)).schema,
                    out, checkpoint)


def feed_freshness(spark, root):
    """Per arrival hour: messages, timed messages, misses of the one-minute target and the worst delay."""
    return fd.feed_freshness(_parsed_feed(spark, root))


def unparsable_messages(spark, root, out: str | None = None, checkpoint: str | None = None):
    """Stream feed messages that cannot give a complete typed sale into the quarantine
    table, with the reason, and return the table."""
    return _drained(spark, root, live.start_quarantine, fd.unparsable_messages(_t(spark, root, "sale_feed")).schema,
                    out, checkpoint)


def stream_batch_reconciliation(spark, root):
    """Per-minute client metrics summed per day against daily counters, key by key."""
    return fd.minute_day_reconciliation(_parsed_feed(spark, root))


def _minutes(spark: SparkSession, root: str, kind: tables.MinuteTable, schema: str, lateness: str,
             out: str | None, checkpoint: str | None) -> DataFrame:
    def start(messages, *places, trigger):
        return tables.start_minutes(messages, kind, *places, trigger, lateness)

    return _drained(spark, root, start, table_schema(schema), out, checkpoint)


def realtime_provider_metrics(spark, root, lateness: str = "1 minute", out: str | None = None, checkpoint: str | None = None):
    """Stream the feed into the table of closed one-minute windows per provider and product."""
    return _minutes(spark, root, tables.provider_minutes(), "provider_minutes", lateness, out, checkpoint)


def minute_client_metrics(spark, root, lateness: str = "1 minute", out: str | None = None, checkpoint: str | None = None):
    """Stream the feed into the table of closed one-minute windows per client and product, with the serving key."""
    return _minutes(spark, root, tables.client_minutes(), "client_minutes", lateness, out, checkpoint)


def minute_throughput(spark, root, max_count: int = 1000, lateness: str = "1 minute", out: str | None = None,
                      checkpoint: str | None = None):
    """Stream the feed into the table of closed one-minute windows over all sales, flagged above a volume limit."""
    return _minutes(spark, root, tables.throughput_minutes(max_count), "throughput_minutes", lateness, out, checkpoint)


def running_daily_counters(spark, root, lateness: str = "1 hour", out: str | None = None, checkpoint: str | None = None):
    """Stream the feed into the daily counters per client and product and return them as they are now."""
    out = out or fresh_dir(spark, "daily_counters")

    def start(messages, *places, trigger):
        return tables.start_counters(messages, *places, trigger, lateness)

    _drained(spark, root, start, table_schema("daily_counters"), out, checkpoint)
    return tables.read_counters(spark, out)


def live_sale_tables(spark, root, out: str | None = None, checkpoint: str | None = None):
    """Bring all live tables of the sale topic up to date and report how far each has got."""
    base = fresh_dir(spark, "live")
    out, checkpoint = out or f"{base}/tables", checkpoint or f"{base}/checkpoints"
    messages = read_feed_stream(spark, table_path(root, "sale_feed"))
    use_utc(spark)
    for query in live.start_live_tables(messages, out, checkpoint, {"availableNow": True}).values():
        query.awaitTermination()
    return fd.table_progress({name: live_table(spark, out, name) for name in LIVE_SCHEMAS})


def late_event_report(spark, root, lateness: str = "1 minute"):
    """Per provider and day: messages the live watermark drops and their worst delay."""
    return replay.late_messages(_parsed_feed(spark, root), lateness)


def large_sale_alerts(spark, root, threshold: float = 1000, out: str | None = None, checkpoint: str | None = None):
    """Stream one WARN alert per feed sale above a threshold into the alert table and return the table."""
    def start(messages, *places, trigger):
        return live.start_alerts(parse_sale_messages(messages), *places, threshold, trigger)

    return _drained(spark, root, start, transforms.large_sale_alerts(_parsed_feed(spark, root)).schema, out, checkpoint)


def large_sale_points(spark, root, threshold: float = 10000, out: str | None = None, checkpoint: str | None = None):
    """Stream one metric point per feed sale above a threshold into the point table and return the table."""
    def start(messages, *places, trigger):
        return live.start_points(parse_sale_messages(messages), *places, threshold, trigger)

    return _drained(spark, root, start, transforms.large_sale_points(_parsed_feed(spark, root)).schema, out, checkpoint)


def provider_day_counters(spark, root, provider_id: str = "2", day: str = COUNTER_DAY,
                          lateness: str = "1 hour", table: str | None = None):
    """One provider's daily counters for one day, as the metrics API serves them.

    They are looked up in the stored counter ``table``, of which one day is read, and there
    only the parts that hold the provider's products. Without one, the table is stored first.
    """
    if table is None:
        table = fresh_dir(spark, "daily_counters")
        running_daily_counters(spark, root, lateness, table)
        tables.merge_counters(spark, table)
    owners = _t(spark, root, "product_owners").where(F.col("provider_id") == provider_id)
    owned = [r.product_id for r in owners.select("product_id").distinct().collect()]  # one provider's catalogue
    return tables.read_counters(spark, table).where(
        (F.col("event_date") == F.lit(day).cast("date")) & F.col("product_id").isin(owned))


def metric_key_counters(spark, root, lateness: str = "1 hour"):
    """The key-value serving items: daily counters of the feed under their
    ``client#product#day`` key."""
    return replay.metric_key_counters(_parsed_feed(spark, root), lateness)


# ------------------------------------------------------------ repairs and audits

def provider_isolation_audit(spark, root):
    """Sale events booked under a provider that does not own the product."""
    return audits.foreign_bookings(_t(spark, root, "sale_log"), _t(spark, root, "product_owners"))


def unexported_purchases(spark, root):
    """Purchases that no provider's export carries, with the reason and the likely product."""
    return audits.unexported_purchases(_t(spark, root, "purchases"), _t(spark, root, "product_owners"),
                                       _t(spark, root, "buyers"))


def missed_live_sales(spark, root):
    """Store sales that never reached the live feed, to be sent again."""
    return audits.missed_sales(_t(spark, root, "store_sales"), _parsed_feed(spark, root),
                               _t(spark, root, "product_owners"))


def counters_vs_export(spark, root, lateness: str = "1 hour"):
    """Per provider and day: live daily counters against the next day's batch export of the same sales."""
    accepted = replay.accepted(_parsed_feed(spark, root), lateness, "day")
    return audits.counters_vs_export(accepted, _t(spark, root, "store_sales"), _t(spark, root, "buyers"), _t(spark, root, "product_owners"))


def corrected_live_sales(spark, root):
    """Live sales that the store has since voided or changed in amount."""
    return audits.corrected_sales(_parsed_feed(spark, root), _t(spark, root, "store_sales"))
