"""Packed sequences hold exactly the library's ids, cut at powers of two."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm.packing import TextEncoder, binary_lengths, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_lengths_are_powers_of_two_that_add_up():
    for tokens in (1, 2, 3, 255, 256, 257, 1_000, 4_097):
        lengths = list(binary_lengths(tokens, 256))
        assert sum(lengths) == tokens and lengths == sorted(lengths, reverse=True)
        assert all(length & (length - 1) == 0 and length <= 256 for length in lengths)
        assert len(set(lengths) - {256}) == len([length for length in lengths if length != 256])


def test_pieces_give_back_every_document(documents, odd_rows):
    rows = [r for r in odd_rows if odd_rows.count(r) == 1 and r[0] not in (None, 8)]
    packed = pack_documents(documents(rows), FILE, end_id=1, longest=256).collect()
    tokenizer = Tokenizer.from_file(FILE)
    for key, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in packed if r.doc_id == key), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert {(r.doc_tokens, r.offset) for r in pieces} == {(len(want), 0)}


def test_buckets_are_ranges_of_sequence_numbers(documents, odd_rows):
    packed = sorted(pack_documents(documents(odd_rows), FILE, end_id=1).collect(), key=lambda r: r.sequence_id)
    assert len({r.sequence_id for r in packed}) == len(packed)
    lengths = [r.length for r in packed]
    assert lengths == sorted(lengths)
    assert sum(r.doc_id is None for r in packed) >= 2  # rows without a key are packed too


def test_empty_tables_and_clashing_names(spark, documents):
    assert pack_documents(documents([(1, "a")]).limit(0), FILE, 1).count() == 0
    clashing = spark.createDataFrame([(1, "a b", 7, 8, 9)], "doc_id long, text string, length long, ids long, task long")
    assert sorted(r.length for r in pack_documents(clashing, FILE, 1).collect()) == [1, 2]
    with pytest.raises(ValueError):
        pack_documents(clashing, FILE, 1, longest=100)


def test_both_ways_to_encode_give_the_same_ids():
    rng = random.Random(1)
    ascii_texts = ["".join(rng.choices([chr(n) for n in range(128)] + list("  \n's abc123"), k=200)) for _ in range(300)]
    texts = [*ascii_texts, "", "a <|endoftext|> b", "naïve   text\u2003é", "I'll don't  WON'T"]
    tokenizer = Tokenizer.from_file(FILE)
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for ranks in (None, Path(RANKS).read_text("ascii")):
        assert [ids.tolist() for ids in TextEncoder(Path(FILE).read_text("utf-8"), ranks).encode(texts)] == want
