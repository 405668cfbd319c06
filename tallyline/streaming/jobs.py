"""Starting the live jobs: raw ingest, quarantine, alerts, metric points, and the whole
live side. Every query has its own checkpoint folder, so each resumes independently
after a stop or a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyline.sinks.writers import append_stream
from tallyline.sources.feed import faulty_messages, parse_sale_messages
from tallyline.streaming import tables, transforms
from tallyline.streaming.dedup import store_first_arrivals


def start_ingest(messages: DataFrame, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Messages → typed raw sale table, appended once a minute, exactly once."""
    return append_stream(parse_sale_messages(messages), out, checkpoint, trigger)


def start_quarantine(messages: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Messages that cannot give a complete typed sale → quarantine table, with the
    reason and the payload text, appended as they arrive."""
    return append_stream(faulty_messages(messages), out, checkpoint, trigger)


def start_dedup_ingest(messages: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None, retention: str | None = None) -> StreamingQuery:
    """Messages → raw sale table keeping the first arrival of every transaction id
    (by arrival time, shard and offset), across batches and restarts. The table is
    partitioned by batch number, so it belongs to one checkpoint."""
    parsed = parse_sale_messages(messages, keep=("shard", "msg_offset", "arrival_time"))

    def store(batch: DataFrame, number: int) -> None:
        store_first_arrivals(batch, out, number, retention)

    return (parsed.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(store).start())


def start_alerts(events: DataFrame, out: str, checkpoint: str, threshold: float = 1000,
                 trigger: dict | None = None) -> StreamingQuery:
    return append_stream(transforms.large_sale_alerts(events, threshold), out, checkpoint, trigger)


def start_points(events: DataFrame, out: str, checkpoint: str, threshold: float = 10000,
                 trigger: dict | None = None) -> StreamingQuery:
    return append_stream(transforms.large_sale_points(events, threshold), out, checkpoint, trigger)


def start_live_tables(messages: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """The whole live side of one sale topic: a stream for each table, in ``out/<table>``
    with its checkpoint in ``checkpoint/<table>``, so that each resumes on its own."""
    events = parse_sale_messages(messages)
    start = {
        "raw_sales": lambda *places: start_ingest(messages, *places, trigger),
        "realtime_metrics": lambda *places: tables.start_minutes(messages, tables.provider_minutes(), *places, trigger),
        "client_minutes": lambda *places: tables.start_minutes(messages, tables.client_minutes(), *places, trigger),
        "daily_counters": lambda *places: tables.start_counters(messages, *places, trigger),
        "alerts": lambda *places: start_alerts(events, *places, trigger=trigger),
        "sale_points": lambda *places: start_points(events, *places, trigger=trigger),
        "quarantine": lambda *places: start_quarantine(messages, *places, trigger),
    }
    return {name: begin(f"{out}/{name}", f"{checkpoint}/{name}") for name, begin in start.items()}
