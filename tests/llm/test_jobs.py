"""The corpus jobs and the pipeline's stages on small tables; all data is made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tallyline.llm.jobs import corpus_personal_data
from tallyline.llm.mixing import mixed_documents

CLASHING = ("position", "positions", "row", "lang_pred", "keep_id", "kept_id", "component_id", "size", "target")


def test_counts_of_personal_data(spark, documents, tmp_path):
    texts = ["", "a@b.cd, 1.2.3.4 and 5.6.7.8", "4111 1111 1111 1111", "1.1.1.1 2.2.2.2 3.3.3.3 4.4.4.4", "+1 (547) 555-5305 c@d.ef"]
    documents(list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(corpus_personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect())
    assert [tuple(r) for r in got] == [(0, 0, 0, 0, 0), (1, 1, 2, 0, 0), (2, 0, 0, 1, 0), (3, 0, 4, 0, 0), (4, 1, 0, 0, 1)]


@pytest.mark.parametrize(("name", "stage"), STAGES[:-1])
def test_stages_on_odd_rows(spark, documents, odd_rows, name, stage):
    rows = [(d, t, "xx" if d == 4 else None, None) for d, t in odd_rows]
    docs = documents(rows).select("*", *[F.lit(1).alias(c) for c in CLASHING])
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in out.collect())
    given = Counter(odd_rows)
    most = 2 if name == "mix" else 1
    assert got and all(n <= most * given[row] for row, n in got.items())
    assert stage(spark, docs.limit(0), "").count() == 0
    if name == "language":
        assert got == Counter({(d, t): n for (d, t), n in given.items() if t and t.strip()})
    if name == "exact copies":
        assert (5, odd_rows[4][1]) in got and (6, odd_rows[5][1]) not in got


def test_the_pipeline_keeps_the_training_order(spark, documents, sentence, tmp_path):
    """Many files, a near copy, an exact copy and a text without letters."""
    rows = [(k, f"{sentence(60, k)}", "xx", ("a", "b", "c")[k % 3]) for k in range(300)]
    rows += [(900, rows[0][1], "xx", "a"), (901, rows[1][1] + " more", "xx", "b"), (902, "12 34", None, "c"), (903, None, None, None)]
    documents(rows).repartition(12).write.parquet(f"{tmp_path}/documents.parquet")
    got = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} <= set(range(300)) and len(got) > 300
    assert all(0 <= r.position <= 1 and r.token_ids for r in got)
    used = sorted((r.position, r.doc_id) for r in got)
    mix = mixed_documents(documents([r for r in rows if r[0] < 300])).select("doc_id", F.explode("positions").alias("p")).collect()
    assert used == sorted((r.p, r.doc_id) for r in mix)
