"""Declared schemas of the input tables, the live metric tables and the parsed sale message.

Nothing is inferred: every read in this library passes one of these.
"""

from pyspark.sql.types import StructType

TABLE_DDL = {
    "buyers": "buyer_id BIGINT, first_name STRING, last_name STRING",
    "purchases": ("purchase_id BIGINT, buyer_id BIGINT, product STRING, "
                  "purchase_date DATE, amount DECIMAL(18,2)"),
    "store_sales": ("purchase_id BIGINT, transaction_id STRING, buyer_id BIGINT, product STRING, "
                    "purchase_date DATE, amount DECIMAL(18,2)"),
    "product_owners": "product_id STRING, provider_id STRING",
    "sale_log": ("transaction_id STRING, provider_id STRING, product_id STRING, "
                 "amount DOUBLE, client_id STRING, event_time TIMESTAMP"),
    "sale_feed": ("shard INT, msg_offset BIGINT, arrival_time TIMESTAMP, "
                  "msg_key BINARY, payload BINARY"),
    "checkout_txns": ("transaction_id STRING, client_name STRING, product_id STRING, "
                      "quantity BIGINT, amount DECIMAL(18,2), event_time TIMESTAMP"),
    "job_runs": ("run_id BIGINT, job_name STRING, run_time TIMESTAMP, status STRING, "
                 "records_processed STRING, error_type STRING, error_message STRING, "
                 "seconds DOUBLE"),
    "api_requests": ("request_id BIGINT, endpoint STRING, status_code INT, "
                     "latency_ms DOUBLE, event_time TIMESTAMP"),
    "metric_points": ("metric STRING, value DOUBLE, unit STRING, event_time TIMESTAMP, "
                      "dimensions ARRAY<STRUCT<name: STRING, value: STRING>>"),
    "alarm_rules": ("rule_name STRING, metric STRING, threshold DOUBLE, "
                    "comparison STRING, periods INT"),
    "staff": ("staff_id BIGINT, full_name STRING, department_id BIGINT, "
              "salary DECIMAL(18,2), hired DATE"),
    "departments": "department_id BIGINT, dept_name STRING",
    "daily_counters": ("client_id STRING, product_id STRING, event_date DATE, txn_count BIGINT, "
                       "total_amount DOUBLE, last_event_time TIMESTAMP"),
    "provider_minutes": ("window_start TIMESTAMP, window_end TIMESTAMP, provider_id STRING, product_id STRING, "
                         "txn_count BIGINT, total_amount DOUBLE, avg_amount DOUBLE"),
    "client_minutes": ("metric_key STRING, client_id STRING, product_id STRING, window_start TIMESTAMP, "
                       "txn_count BIGINT, total_amount DOUBLE"),
    "raw_sales": ("shard INT, msg_offset BIGINT, transaction_id STRING, provider_id STRING, product_id STRING, "
                  "amount DOUBLE, client_id STRING, event_time TIMESTAMP"),
    "alerts": ("shard INT, msg_offset BIGINT, alert_time TIMESTAMP, level STRING, message STRING, "
               "client_id STRING, amount DOUBLE"),
    "sale_points": ("shard INT, msg_offset BIGINT, metric STRING, value DOUBLE, event_time TIMESTAMP, "
                    "dimensions ARRAY<STRUCT<name: STRING, value: STRING>>"),
    "quarantine": "shard INT, msg_offset BIGINT, reason STRING, payload STRING",
    "throughput_minutes": ("window_start TIMESTAMP, window_end TIMESTAMP, txn_count BIGINT, total_amount DOUBLE, "
                           "over_limit BOOLEAN"),
}

# The typed sale event: the raw sale table, the sale log and parsed feed messages.
SALE_EVENT_DDL = TABLE_DDL["sale_log"]


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def ddl_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
