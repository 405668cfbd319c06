"""Encoding and decoding equal those of the tokenizer library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm.word_bpe import WordBpe, encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = ["", "  ", " a\n\tb  c ", "ΑΣ ΣΑΣ", "İstanbul", "x<|endoftext|>y <|startoftext|>", "é é", "it's we'LL 12 345",
         "ab" * 3000 + " " + "xyz" * 50, "日本語テキスト", "a b c", "\x1c\x1dq", "👩‍👩‍👧 ok!!!...", "ſ K Å", "don't'"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("text", TEXTS)
def test_equals_the_library(text, library):
    ids, decoded = WordBpe(open(FILE, encoding="utf-8").read()).encode_and_decode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<i4").tolist() == expected
    assert decoded == library.decode(expected, skip_special_tokens=False)


def test_documents(documents, odd_rows, library):
    got = encode_documents(documents(odd_rows).withColumnRenamed("n_chars", "token_ids"), FILE).collect()
    expected = [(d, library.encode(t or "", add_special_tokens=False).ids) for d, t in odd_rows]
    assert sorted(((r.doc_id or -1, r.token_ids) for r in got)) == sorted((d or -1, ids) for d, ids in expected)
    assert encode_documents(documents([]), FILE).count() == 0
