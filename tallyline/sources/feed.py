"""The live sale feed: typed parsing of JSON sale messages, fault triage, and
the streaming scan of the feed.

A message is ``(shard, msg_offset, arrival_time, msg_key, payload)``. The payload
is UTF-8 JSON with the fields ``transaction_id``, ``provider_id``, ``product_id``,
``client_id`` (text), ``amount`` (a number) and ``timestamp`` (ISO-8601 with a
zone). Parsing goes through Spark's VARIANT type so that each field's JSON type
can be checked on the JVM: a wrongly typed field becomes null instead of being
coerced, and a payload that is not one whole JSON object gives six nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import table_schema
from tallyline.session import is_single_file

TEXT_FIELDS = ("transaction_id", "provider_id", "product_id", "client_id")
REQUIRED_FIELDS = ("transaction_id", "provider_id", "product_id", "amount", "client_id",
                   "timestamp")
# JSON number types as the VARIANT type reports them.
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# ISO-8601 date and time with a zone: Z or a numeric offset.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


# Every field read as a VARIANT, so its JSON type can be checked: an absent field
# is SQL null, a JSON null is a variant null.
_FIELDS = ", ".join(f"`{name}`: VARIANT" for name in REQUIRED_FIELDS)
_MESSAGE_SCHEMA = f"m ARRAY<STRUCT<{_FIELDS}>>, z INT"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_message(messages: DataFrame, keep: tuple[str, ...], text: Column) -> DataFrame:
    """``keep``, the payload text, and ``_m``: its fields, or null unless it is one whole JSON object.

    The parser stops at the end of a first object and ignores what follows. So the
    payload is read as the only item of a list with another field behind it, which
    is reached only when nothing else is there. Text that closes the list itself can
    still reach it, but then there are more fields than these two.
    """
    wrapped = F.concat(F.lit('{"m":['), text, F.lit('],"z":1}'))
    read = messages.select(*keep, text.alias("payload"), F.from_json(wrapped, _MESSAGE_SCHEMA, _STRICT_JSON).alias("_j"),
                           (~text.contains("]") | (F.json_object_keys(wrapped) == F.array(F.lit("m"), F.lit("z")))).alias("_closed"))
    whole = (F.col("_j.z") == 1) & (F.size("_j.m") == 1) & F.col("_closed")
    return read.select(*keep, "payload", F.when(whole, F.col("_j.m")[0]).alias("_m"))


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin(*_NUMBER_TYPES)


def _text(value: Column) -> Column:
    return F.when(_kind(value) == "STRING", F.variant_get(value, "$", "string"))


def _amount(value: Column) -> Column:
    kind = _kind(value)
    return (F.when(_is_number(kind), F.variant_get(value, "$", "double"))
            .when((kind == "STRING") & (F.variant_get(value, "$", "string") == "NaN"),
                  F.lit(float("nan"))))


def _iso_time(value: Column) -> Column:
    text = _text(value)
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def parse_sale_messages(messages: DataFrame, keep: tuple[str, ...] = ("shard", "msg_offset"),
                        payload: str = "payload") -> DataFrame:
    """Give raw sale messages the typed sale schema, one row per message.

    Works on batch and streaming DataFrames alike. Columns: ``keep``, then
    transaction_id, provider_id, product_id, amount, client_id, event_time.
    A missing, null or wrongly typed field is null; an amount sent as the text
    "NaN" is NaN; extra fields are ignored; text is kept exactly. The payload is
    parsed once per message into a struct of variants; the typed columns are read
    from that struct in a second projection.
    """
    doc = _with_message(messages, keep, F.col(payload).cast("string"))
    field = {name: F.col(f"_m.`{name}`") for name in REQUIRED_FIELDS}
    return doc.select(
        *keep,
        _text(field["transaction_id"]).alias("transaction_id"),
        _text(field["provider_id"]).alias("provider_id"),
        _text(field["product_id"]).alias("product_id"),
        _amount(field["amount"]).alias("amount"),
        _text(field["client_id"]).alias("client_id"),
        _iso_time(field["timestamp"]).alias("event_time"),
    )


def message_faults(messages: DataFrame, keep: tuple[str, ...] = ("shard", "msg_offset"),
                   payload: str = "payload") -> DataFrame:
    """Each message with ``reason``: why its payload cannot give a complete typed
    sale, or null when it can. The first that applies:
    'not_json' (not one whole JSON object), 'missing_field' (a required field
    absent; present with null is not missing), 'bad_amount' (present, not null,
    not a JSON number), 'bad_timestamp' (present, not null, not an ISO-8601 time
    with zone). The payload is parsed once per message."""
    doc = _with_message(messages, keep, F.col(payload).cast("string"))
    members = doc.select(*keep, "payload", F.col("_m").isNotNull().alias("_object"),
                         *[F.col(f"_m.`{n}`").alias(f"_f_{n}") for n in REQUIRED_FIELDS])
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col(f"_f_{name}").isNull()
    amount, stamp = F.col("_f_amount"), F.col("_f_timestamp")
    bad_amount = ~F.is_variant_null(amount) & ~_is_number(_kind(amount))
    bad_time = ~F.is_variant_null(stamp) & _iso_time(stamp).isNull()
    reason = (F.when(~F.col("_object"), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad_amount, F.lit("bad_amount"))
              .when(bad_time, F.lit("bad_timestamp")))
    return members.select(*keep, reason.alias("reason"), "payload")


def faulty_messages(messages: DataFrame, keep: tuple[str, ...] = ("shard", "msg_offset"),
                    payload: str = "payload") -> DataFrame:
    """Only the messages with a fault, with the reason and the payload text.

    Rows come out of an ``explode`` of a one-or-zero element array rather than a
    filter on the reason: a filter would be pushed below the projections and
    re-evaluate the parse for every reference, while a generator keeps the reason
    computed once per message."""
    faults = message_faults(messages, keep, payload)
    return faults.select(*keep, F.explode(F.array_compact(F.array("reason"))).alias("reason"), "payload")


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to sale messages landing as Parquet files in a folder, or in one file.

    A broker topic gives the same columns after renaming (partition to shard,
    offset to msg_offset, timestamp to arrival_time, key and value).
    """
    reader = spark.readStream.schema(table_schema("sale_feed"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, path):  # a stream takes a file only as a match of a pattern
        folder, _, name = path.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to a broker topic and rename its columns to the feed's.

    Needs the broker connector on the classpath, which this build does not test.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").alias("shard"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("arrival_time"),
                      F.col("key").alias("msg_key"), F.col("value").alias("payload"))
