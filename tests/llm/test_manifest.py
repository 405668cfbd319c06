"""Roots and proofs against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyline.llm.manifest import folded, row_digest, with_proofs


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_root(digests: list[str], arity: int) -> str:
    while len(digests) > 1:
        digests = [hashed(*digests[i:i + arity]) for i in range(0, len(digests), arity)]
    return digests[0]


def rows_of(sizes: dict) -> list[tuple]:
    return [(n, lang, hashed(str(lang), str(n))) for lang, size in sizes.items() for n in range(size)]


@pytest.mark.parametrize("arity", [2, 8])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, "b": 1}, {"a": 9, None: 8, "é": 1}, {"b": 70, "a": 65, None: 3}])
def test_roots_and_proofs_match_a_plain_tree(spark, sizes, arity):
    rows = spark.createDataFrame(rows_of(sizes), "doc_id long, lang string, digest string").repartition(3)
    got = with_proofs(rows, arity=arity).withColumn("back", folded(F.col("row.digest"), F.col("proof"))).collect()
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: plain_root([hashed(str(g), str(n)) for n in range(sizes[g])], arity) for g in order}
    root = plain_root([subroots[g] for g in order], arity)
    assert len(got) == sum(sizes.values())
    assert all((r.subroot, r.root, r.back) == (subroots[r.row.lang], root, root) for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame(rows_of({"a": 20}), "doc_id long, lang string, digest string")
    changed = with_proofs(rows).withColumn("back", folded(F.sha2("row.digest", 256), F.col("proof")))
    assert changed.filter("back = root").count() == 0


def test_odd_rows(spark, documents, odd_rows):
    """Repeated rows and keys, null keys and clashing names each keep their own leaf."""
    docs = documents(odd_rows).withColumn("tree", F.lit(1)).withColumn("proof", F.lit("x")).withColumn("run", F.lit(2))
    leaves = docs.withColumn("digest", row_digest([F.col("doc_id"), F.col("text")]))
    got = with_proofs(leaves).withColumn("back", folded(F.col("row.digest"), F.col("proof")))
    assert got.count() == len(odd_rows) and got.filter("back = root").count() == len(odd_rows)
    assert got.filter("row.proof = 'x'").count() == len(odd_rows)
    assert with_proofs(leaves.limit(0)).count() == 0


def test_digest_tells_null_from_empty_and_joined_values(spark):
    rows = spark.createDataFrame([(None, "-"), ("", "-"), ("-", None), ("ab", "c"), ("a", "bc")], "a string, b string")
    digests = {r[0] for r in rows.select(row_digest([F.col("a"), F.col("b")])).collect()}
    assert len(digests) == 5 and hashed("2:ab", "1:c") in digests and hashed("-", "1:-") in digests
