"""Constraint checks that Parquet does not enforce: keys, references, required
values, text length and amount precision. Each returns one row per (id, rule)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import composed, stripped

MAX_TEXT_LENGTH = 100
# Largest absolute amount a numeric(10,2) column can hold is below this.
AMOUNT_LIMIT = 100_000_000


def _rule_rows(df: DataFrame, id_col: str, rules: dict) -> DataFrame:
    """Unpivot boolean rule columns into (id, rule) rows for the rules that hold."""
    flagged = df.select(id_col, F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
                        .alias("_rules"))
    return (flagged.select(id_col, F.explode("_rules").alias("rule"))
            .where(F.col("rule").isNotNull()))


def _duplicate_ids(df: DataFrame, id_col: str) -> DataFrame:
    return (df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(id_col, F.lit("duplicate_id").alias("rule")))


def buyer_violations(buyers: DataFrame) -> DataFrame:
    """Duplicate ids, null names, names over 100 characters (code points as stored)."""
    row_rules = _rule_rows(buyers, "buyer_id", {
        "null_first_name": F.col("first_name").isNull(),
        "null_last_name": F.col("last_name").isNull(),
        "first_name_too_long": F.char_length("first_name") > MAX_TEXT_LENGTH,
        "last_name_too_long": F.char_length("last_name") > MAX_TEXT_LENGTH,
    })
    return row_rules.unionByName(_duplicate_ids(buyers, "buyer_id")).distinct()


def purchase_violations(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Duplicate ids, unknown buyers, null product or amount, long product text and
    amounts beyond ten digits."""
    known = buyers.select("buyer_id").distinct().withColumn("_known", F.lit(True))
    checked = purchases.join(known, "buyer_id", "left")
    row_rules = _rule_rows(checked, "purchase_id", {
        "unknown_buyer": F.col("_known").isNull(),
        "null_product": F.col("product").isNull(),
        "null_amount": F.col("amount").isNull(),
        "product_too_long": F.char_length("product") > MAX_TEXT_LENGTH,
        "amount_precision": F.abs(F.col("amount")) >= F.lit(AMOUNT_LIMIT),
    })
    return row_rules.unionByName(_duplicate_ids(purchases, "purchase_id")).distinct()


def buyer_name_quality(buyers: DataFrame) -> DataFrame:
    """Every buyer with cleaned names, the faults of the stored ones, and the number of namesakes.

    Clean names are in Unicode form NFC without white space at their ends. Namesakes are other
    buyers whose clean names are equal but for case. They are counted per name first, so a
    very common name costs no more than a rare one.
    """
    names = ("first_name", "last_name")
    clean = {n: stripped(composed(F.col(n))) for n in names}
    any_name = lambda fault: F.coalesce(fault(F.col(names[0])), F.lit(False)) | F.coalesce(fault(F.col(names[1])), F.lit(False))
    rows = buyers.select(
        "buyer_id", *[c.alias(f"clean_{n}") for n, c in clean.items()],
        any_name(lambda c: c != stripped(c)).alias("padded"),
        any_name(lambda c: (c == F.upper(c)) & (c != F.lower(c))).alias("upper_case"),
        any_name(lambda c: c != composed(c)).alias("decomposed"))
    lowered = [F.lower(f"clean_{n}") for n in names]
    full = F.when((lowered[0] != "") & (lowered[1] != ""), F.struct(*[c.alias(n) for c, n in zip(lowered, names)]))
    rows = rows.withColumn("_name", full)
    shared = (rows.where("_name IS NOT NULL").groupBy("_name").agg(F.count_distinct(F.struct("buyer_id")).alias("_buyers"))
              .where("_buyers > 1"))
    return rows.join(shared, "_name", "left").select(
        "buyer_id", "clean_first_name", "clean_last_name", "padded", "upper_case", "decomposed",
        F.coalesce(F.col("_buyers") - 1, F.lit(0)).alias("namesakes"))
