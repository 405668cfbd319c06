"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space, last name, as stored; null when either part is null."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def as_date(value: dt.date | str) -> Column:
    return F.lit(value).cast("date")


def as_timestamp(value: dt.datetime | str) -> Column:
    return F.lit(value).cast("timestamp")


def time_bucket(ts: Column, unit: str) -> Column:
    """Truncate a timestamp to its minute, hour, day or month (UTC)."""
    if unit not in ("minute", "hour", "day", "month"):
        raise ValueError("unit is minute, hour, day or month")
    return F.date_trunc(unit, ts)


def months_before(as_of: dt.date | str, months: int) -> Column:
    """``as_of`` minus calendar months, clamped to the end of a shorter month
    (2024-08-31 minus 6 months is 2024-02-29). Folded to a literal by Catalyst."""
    return F.add_months(as_date(as_of), -int(months))


def days_before(as_of: dt.date | str, days: int) -> Column:
    return F.date_sub(as_date(as_of), int(days))


def ratio(total: Column, count: Column) -> Column:
    """Mean as total over count, in double precision; null on a zero count."""
    return total.cast("double") / F.when(count > 0, count)


def money_double(amount: Column, places: int = 2) -> Column:
    """Round money half up (exact on decimals) and hand it out as a float."""
    return F.round(amount, places).cast("double")


def plain_amount(amount: Column) -> Column:
    """An amount as text with exactly two decimals and never an exponent."""
    return F.coalesce(amount.try_cast("decimal(38,2)").cast("string"),
                      amount.cast("string"))


def metric_key(client: Column, product: Column, ts: Column) -> Column:
    """The key-value serving key ``client#product#yyyy-MM-dd`` (UTC day of ``ts``);
    null when any part is null. Text is joined as it is, untrimmed."""
    return F.concat(client, F.lit("#"), product, F.lit("#"), F.date_format(ts, "yyyy-MM-dd"))


_KEY_PATTERN = r"^([^#]*)#([^#]*)#(.*)$"


def metric_key_parts(key: Column) -> tuple[Column, Column, Column]:
    """Split a metric key into client text, product text and the key's date."""
    client = F.regexp_extract(key, _KEY_PATTERN, 1)
    product = F.regexp_extract(key, _KEY_PATTERN, 2)
    day = F.try_to_date(F.regexp_extract(key, _KEY_PATTERN, 3), "yyyy-MM-dd")
    matched = key.rlike(_KEY_PATTERN)
    return (F.when(matched, client), F.when(matched, product), F.when(matched, day))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour 0-23, weekday 1-7 (Sunday = 1), month and year of a UTC timestamp."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.dayofweek(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def is_error_status(status: Column) -> Column:
    """A run failed when its status, trimmed and lower-cased, is 'error'."""
    return F.coalesce(F.lower(F.trim(status)) == "error", F.lit(False))


def is_success_status(status: Column) -> Column:
    return F.coalesce(F.lower(F.trim(status)) == "success", F.lit(False))


def record_count(text: Column) -> Column:
    """A record count stored as text ('12,345', '812', 'N/A') as a whole number."""
    return F.regexp_replace(text, ",", "").try_cast("bigint")


# The characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def composed(text: Column) -> Column:
    """Text in Unicode form NFC, so that an accented letter is one character however it was typed."""
    normal = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False))
    return F.when(text.isNotNull(), normal)


def stripped(text: Column) -> Column:
    """Text without Unicode white space at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))
