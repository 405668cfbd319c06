"""The store gives back what the tokenizer library makes of every text."""

import os
import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tallyline.llm import token_store
from tallyline.llm.perfect_hash import PerfectHash
from tallyline.llm.token_store import PieceEncoder, locate, read_documents, write_token_store

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(3).integers(-2**63, 2**63 - 1, 20_000)
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).numbers(keys[:5])) == 5


def test_round_trip(documents, odd_rows):
    library = Tokenizer.from_file(FILE)
    rows = [*odd_rows, (20, "a  b\n\nc "), (21, " lead <|endoftext|> x"), (22, "it's\t\tfine  ")]
    docs = documents(rows)
    store = write_token_store(docs, FILE, 2)
    got = read_documents(store, locate(store, docs)).collect()
    found = sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert found == sorted((d is not None, d or 0, [*library.encode(t or "", add_special_tokens=False).ids, 2])
                           for d, t in rows)
    at = 0
    for r in sorted(got, key=lambda r: r.start):  # one after the other, ids ascending
        assert r.start == at
        at += len(r.ids) // 4
    ids = [r.doc_id or 0 for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids)


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    """Made-up texts of known, new, signed, foreign and very long words, also when no more pieces are kept."""
    monkeypatch.setattr(token_store, "KEPT_PIECES", 300)
    rng = random.Random(8)
    library, encoder = Tokenizer.from_file(FILE), PieceEncoder(Path(FILE).read_text("utf-8"))
    word = lambda: "".join(rng.choices("abcdeéßñŁɏ", k=rng.choice([1, 3, 9]))) + rng.choice(["", "", ",", ".", "!?", "'s", "$$$", "_", "\n", ".\nAb", "7"])
    odd = ["", " ", "\n", "\t", "x" * 500, "<|endoftext|>", "don't", "日本", "\x00", "\xa0", "a\u2028b", "é" * 300 + "!", "\U0001F600,"]
    words = [word() for _ in range(600)] + odd * 5
    assert encoder.words is not None
    for _ in range(40):
        texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(20)]
        assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == [
            library.encode(text, add_special_tokens=False).ids for text in texts]
    assert 0 < len(encoder.numbers) == encoder.pieces < 900 and max(map(len, encoder.numbers)) <= token_store.LONG_PIECE


def test_unknown_keys_and_empty_tables(spark, documents):
    store = write_token_store(documents([(k, "text") for k in range(50)]), FILE, 2)
    asked = spark.range(40, 90).withColumnRenamed("id", "doc_id")
    assert {r.doc_id for r in locate(store, asked).collect()} == set(range(40, 50))
    empty = write_token_store(documents([]), FILE, 2)
    assert read_documents(empty, locate(empty, asked)).count() == 0
