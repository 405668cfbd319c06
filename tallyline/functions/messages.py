"""JSON encodings of sales as messages. Nulls are written as JSON null, never
left out, and the encodings round-trip through the feed parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microsecond ISO-8601 UTC times, so a parsed message gives back the exact time.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def to_json_keep_nulls(fields: Column, timestamp_format: str = ISO_MICROS) -> Column:
    return F.to_json(fields, {"ignoreNullFields": "false", "timestampFormat": timestamp_format})


def purchase_message(buyer_id: str = "buyer_id", product: str = "product", amount: str = "amount",
                     day: str = "purchase_date") -> Column:
    """client_id (the buyer id as a number), product, amount as an exact JSON number
    and sale_date as yyyy-MM-dd."""
    return to_json_keep_nulls(F.struct(F.col(buyer_id).alias("client_id"), F.col(product).alias("product"),
                                       F.col(amount).alias("amount"),
                                       F.date_format(day, "yyyy-MM-dd").alias("sale_date")))


def sale_event_message() -> Column:
    """client_id, product_id, amount (a number; NaN as the text "NaN") and
    event_time as ISO-8601 UTC text to the microsecond."""
    return to_json_keep_nulls(F.struct("client_id", "product_id", "amount", "event_time"))


def message_key(product: str = "product_id") -> Column:
    """The partitioning key of a sale message: the product id as UTF-8 bytes."""
    return F.encode(F.col(product), "UTF-8")
