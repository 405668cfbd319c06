"""Operational analytics over the job run log, the API request log and metric
points: success rates, durations, error counts, the job ledger, request metrics,
latency percentiles and threshold alarms over consecutive five-minute periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.columns import as_timestamp, is_error_status, is_success_status, ratio, record_count
from tallyline.operators.filters import on_day

PERIOD_SECONDS = 300
LEDGER_COLUMNS = ("job_name", "run_id", "last_run_time", "status", "records_processed",
                  "error_message")


def distinct_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each run once. Repeated log rows are exact copies, so the run's
    id and the columns in use tell them apart, and long error texts are not shuffled."""
    return runs.select("run_id", *columns).distinct()


def success_rate(runs: DataFrame, by: str = "job_name") -> DataFrame:
    """Runs processed, runs failed and (processed - errors) / max(processed, 1) * 100."""
    return (distinct_runs(runs, by, "status").groupBy(by)
            .agg(F.count(F.lit(1)).alias("processed"),
                 F.count_if(is_error_status(F.col("status"))).alias("errors"))
            .withColumn("success_rate",
                        (F.col("processed") - F.col("errors")).cast("double")
                        / F.greatest(F.col("processed"), F.lit(1)) * 100.0))


def run_durations(runs: DataFrame) -> DataFrame:
    """Per job, over runs with a duration: count, mean and longest seconds."""
    timed = distinct_runs(runs, "job_name", "seconds").where(F.col("seconds").isNotNull())
    return timed.groupBy("job_name").agg(F.count(F.lit(1)).alias("runs"),
                                         F.avg("seconds").alias("avg_seconds"),
                                         F.max("seconds").alias("max_seconds"))


def error_counts(runs: DataFrame) -> DataFrame:
    """Failed runs per error type (null is a type of its own)."""
    failed = distinct_runs(runs, "status", "error_type").where(is_error_status(F.col("status")))
    return failed.groupBy("error_type").agg(F.count(F.lit(1)).alias("errors"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Last write wins per job: the run with the greatest (run_time, run_id), with
    its values exactly as stored. ``max_by`` aggregates map-side, so a job with
    most of the log still costs one small row per task."""
    latest = F.struct("run_id", F.col("run_time").alias("last_run_time"), "status",
                      "records_processed", "error_message")
    return (runs.groupBy("job_name")
            .agg(F.max_by(latest, F.struct("run_time", "run_id")).alias("_latest"))
            .select("job_name", "_latest.*")
            .select(*LEDGER_COLUMNS))


def fresh_jobs(ledger: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Jobs whose latest run succeeded on the ``as_of`` UTC day, with the record
    count read as a number (thousands commas removed; 'N/A' is null)."""
    ok = on_day(ledger, as_of, "last_run_time").where(is_success_status(F.col("status")))
    return ok.select("job_name", "last_run_time",
                     record_count(F.col("records_processed")).alias("records"))


def request_metrics(requests: DataFrame) -> DataFrame:
    """Requests per endpoint and status code, with each endpoint's request count and
    mean latency. The per-code groups are aggregated first; the endpoint figures
    are window sums over those few rows, not over the requests."""
    by_code = (requests.groupBy("endpoint", "status_code")
               .agg(F.count(F.lit(1)).alias("request_count"),
                    F.sum("latency_ms").alias("_lat_sum"), F.count("latency_ms").alias("_lat_n")))
    endpoint = Window.partitionBy("endpoint")
    return by_code.select(
        "endpoint", "status_code", "request_count",
        F.sum("request_count").over(endpoint).alias("endpoint_requests"),
        (F.sum("_lat_sum").over(endpoint)
         / F.when(F.sum("_lat_n").over(endpoint) > 0, F.sum("_lat_n").over(endpoint)))
        .alias("endpoint_latency_ms"))


def latency_percentiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per endpoint and UTC
    hour. The rank error is at most 1 / accuracy of the group size."""
    timed = requests.where(F.col("latency_ms").isNotNull())
    return (timed.groupBy("endpoint", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"))
            .select("endpoint", "hour_start", "requests", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def period_means(points: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Mean value per metric and epoch-aligned period, over non-null values."""
    valued = points.where(F.col("value").isNotNull())
    index = F.floor(F.unix_seconds("event_time") / F.lit(period_seconds)).cast("bigint")
    return valued.groupBy("metric", index.alias("period")).agg(F.avg("value").alias("mean_value"))


def evaluate_alarms(points: DataFrame, rules: DataFrame,
                    period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Every period that ends a run of at least ``periods`` consecutive breaching
    periods of a rule. A period without points ends a run."""
    return (fired_alarms(points, rules, period_seconds)
            .select("rule_name", "metric",
                    F.timestamp_seconds(F.col("period") * period_seconds).alias("period_start"),
                    "mean_value"))


def fired_alarms(points: DataFrame, rules: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The fired alarms by period number, each with ``run_length``, the breaching periods
    of its run so far.

    Runs are found as islands: among one rule's breaching periods, ``period -
    row_number`` is constant along a run of consecutive periods, and the row
    number inside the island is the run length so far. The window holds one row
    per breaching period, bounded by the time span rather than by the point count.
    """
    means = period_means(points, period_seconds)
    paired = means.join(rules, "metric")
    comparison, threshold, mean = F.col("comparison"), F.col("threshold"), F.col("mean_value")
    breach = (F.when(comparison == "GreaterThanThreshold", mean > threshold)
              .when(comparison == "LessThanThreshold", mean < threshold)
              .when(comparison == "GreaterThanOrEqualToThreshold", mean >= threshold)
              .when(comparison == "LessThanOrEqualToThreshold", mean <= threshold)
              .otherwise(F.lit(False)))
    breaching = paired.where(breach)
    ordered = Window.partitionBy("rule_name").orderBy("period")
    islands = breaching.withColumn("_island", F.col("period") - F.row_number().over(ordered))
    in_island = Window.partitionBy("rule_name", "_island").orderBy("period")
    runs = islands.withColumn("run_length", F.row_number().over(in_island))
    return (runs.where(F.col("run_length") >= F.col("periods"))
            .select("rule_name", "metric", "period", "mean_value", "run_length"))


def incidents(points: DataFrame, rules: DataFrame, runs: DataFrame, requests: DataFrame,
              period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Fired alarms merged into incidents, with the failed jobs and API errors within each.

    An alarm stands for its whole run of breaching periods. Periods of any rules that
    coincide or adjoin are one incident. An incident is made of whole periods, so runs and
    requests are summed by period and joined on its number, not on a time range. The one
    window over all periods holds a row for each alarmed period (at most 288 a day).
    """
    first = F.col("period") - F.col("run_length") + 1
    alarmed = (fired_alarms(points, rules, period_seconds)
               .select("rule_name", F.explode(F.sequence(first, F.col("period"))).alias("period"))
               .groupBy("period").agg(F.collect_set("rule_name").alias("rules")))
    period_of = lambda time: F.floor(F.unix_seconds(time) / F.lit(period_seconds)).cast("bigint").alias("period")
    failed = (distinct_runs(runs, "job_name", "run_time", "status").where(is_error_status(F.col("status")))
              .groupBy(period_of("run_time")).agg(F.count("*").alias("failed"), F.collect_set("job_name").alias("jobs")))
    served = requests.groupBy(period_of("event_time")).agg(
        F.count("*").alias("served"), F.count_if(F.col("status_code").between(500, 599)).alias("broken"),
        F.sum("latency_ms").alias("latency"), F.count("latency_ms").alias("timed"))
    island = F.col("period") - F.row_number().over(Window.orderBy("period"))
    periods = alarmed.withColumn("incident", island).join(failed, "period", "left").join(served, "period", "left")
    names = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column))))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    at = lambda period: F.timestamp_seconds(period * period_seconds)
    return periods.groupBy("incident").agg(
        at(F.min("period")).alias("start_time"), at(F.max("period") + 1).alias("end_time"), names("rules").alias("rule_names"),
        total("failed").alias("failed_runs"), names("jobs").alias("failed_jobs"), total("served").alias("requests"),
        total("broken").alias("server_errors"), ratio(F.sum("latency"), F.sum("timed")).alias("latency_ms")).drop("incident")


def export_runs(exported: DataFrame, reconciled: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """One job ledger entry per provider for a daily export: its rows, and whether it balances with its source."""
    rows = exported.groupBy("provider_id").agg(F.count("*").alias("rows"))
    ok = F.coalesce("balanced", F.lit(False))
    fault = F.format_string("exported %d purchases of %s, the source has %d of %s", "export_txns", F.col("export_total").cast("string"),
                            "source_txns", F.col("source_total").cast("string"))
    return reconciled.join(rows, "provider_id", "left").select(
        F.concat(F.lit("daily_export_provider_"), "provider_id").alias("job_name"), F.lit(None).cast("bigint").alias("run_id"),
        as_timestamp(run_time).alias("last_run_time"), F.when(ok, "success").otherwise("error").alias("status"),
        F.coalesce("rows", F.lit(0)).cast("string").alias("records_processed"), F.when(~ok, fault).alias("error_message"))


def log_metric_points(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Metric points that the two logs give, in the form that the alarms read.

    Every five-minute period with runs gives their number, the failed ones and the
    success rate. Every timed run gives its seconds, every request a count of one and
    its latency.
    """
    def point(metric, value, unit, time, *dimensions):
        names = [F.struct(F.lit(n).alias("name"), F.col(c).cast("string").alias("value")) for n, c in dimensions]
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"), F.lit(unit).alias("unit"),
                        time.alias("event_time"),
                        (F.array(*names) if names else F.lit(None)).cast(
                            "array<struct<name:string,value:string>>").alias("dimensions"))

    once = distinct_runs(runs, "job_name", "run_time", "status", "seconds")
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("run_time") / PERIOD_SECONDS) * PERIOD_SECONDS)
    periods = once.groupBy(start.alias("start")).agg(
        F.count("*").alias("runs"), F.count_if(F.coalesce(is_error_status(F.col("status")), F.lit(False))).alias("failed"))
    at, n, failed = F.col("start"), F.col("runs"), F.col("failed")
    of_periods = periods.select(F.explode(F.array(
        point("processed_transactions", n, "Count", at), point("processing_errors", failed, "Count", at),
        point("success_rate", (n - failed) / n * 100, "Percent", at))).alias("p"))
    of_runs = once.where("seconds IS NOT NULL").select(
        point("function_seconds", F.col("seconds"), "Seconds", F.col("run_time"), ("FunctionName", "job_name")).alias("p"))
    time, latency = F.col("event_time"), F.col("latency_ms")
    slow = point("api_latency", latency, "Milliseconds", time, ("Endpoint", "endpoint"))
    of_requests = requests.select(F.explode(F.array_compact(F.array(
        point("request_count", F.lit(1), "Count", time, ("Endpoint", "endpoint"), ("StatusCode", "status_code")),
        F.when(latency.isNotNull(), slow)))).alias("p"))
    return of_periods.unionAll(of_runs).unionAll(of_requests).select("p.*")
