"""Fingerprints follow the text's content, and the table's rows follow each other by id."""

import hashlib

from tallyline.llm.fingerprints import document_fingerprints, edited, fingerprint, likeness


def test_likeness_follows_shared_content(sentence):
    for words in (30, 300, 5_000):
        text = sentence(words, words)
        half = text[:len(text) // 2]
        other = sentence(words, words + 1)
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert likeness(fingerprint(text), fingerprint(other)) < 0.15
        assert 0.25 < likeness(fingerprint(text), fingerprint(half + other[:len(half)])) < 0.75
        assert likeness(fingerprint(text), fingerprint(text[:len(half)] + "XX" + text[len(half):])) > 0.8


def test_texts_without_structure():
    for text in ("", "a", "ab" * 50_000, " " * 1000):
        assert fingerprint(text) == fingerprint(text)
        assert len(fingerprint(text)) < 500
        assert 0 <= likeness(fingerprint(text), fingerprint("something else")) <= 1


def test_documents_follow_each_other(documents, odd_rows, sentence):
    rows = [(100 + 3 * k, sentence(40, k)) for k in range(60)] + odd_rows
    got = document_fingerprints(documents(rows)).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = []
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        other = edited(text, following)
        expected.append((doc_id, len(text), hashlib.sha256(other.encode()).hexdigest(), fingerprint(text), fingerprint(other),
                         likeness(fingerprint(text), fingerprint(other)), likeness(fingerprint(text), fingerprint(following))))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert edited("abcde", "xyz") == "abcxy" and edited("abcd", "x") == "abx"


def test_small_tables(documents):
    assert document_fingerprints(documents([])).count() == 0
    row = document_fingerprints(documents([(1, "abcd")])).first()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and row.near_next == 1
