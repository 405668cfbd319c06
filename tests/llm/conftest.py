"""Helpers for tables of texts that tests build themselves."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(r[0], r[1], *(r[2:] or (None, None)), len(r[1]) if r[1] else None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(3)
    return build


@pytest.fixture
def sentence():
    """Random words, the same for one seed."""
    def build(words, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))
    return build


@pytest.fixture
def odd_rows(sentence):
    """Made-up rows with nulls, empty and long texts, ties, repeated rows and a repeated id."""
    long = sentence(30_000, 1)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "Ünï — 日本 \U0001F600 a\tb  c"), (5, long), (6, long), (7, "a b"),
            (7, "a b"), (8, "x y z"), (8, "other"), (None, "a b"), (None, None), (9, "one")]
