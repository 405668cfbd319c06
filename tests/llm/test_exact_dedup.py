"""Groups of equal texts, against a plain dictionary."""

import hashlib
import random
import re

from tallyline.llm import exact_dedup
from tallyline.llm.exact_dedup import PatriciaTrie, exact_duplicates


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(d, keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for d, _ in members]
    return out


def key(row):
    return [(v is None, v or 0) if not isinstance(v, str) else v for v in row]


def test_groups(documents, odd_rows, monkeypatch):
    rng = random.Random(4)
    rows = odd_rows + [(100 + i, " ".join(rng.choices(["ab", "abc", "b", "c"], k=rng.randint(1, 4)))) for i in range(400)]
    got = exact_duplicates(documents(rows).withColumnRenamed("source", "group")).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_spilled_subtrees_are_merged(monkeypatch):
    monkeypatch.setattr(exact_dedup, "TRIE_BYTES", 600)
    rows = [(0, i, f"text {i % 7}") for i in range(60)]
    found = list(exact_dedup.merge_within_task(iter(rows)))
    local = sorted((r[4], r[5], r[3], r[0], r[6], r[7], r[8]) for r in found if r[3] is not None)
    assert len(local) > 7
    settled = {g: (keep, size) for g, keep, size in exact_dedup.owners(iter(local))}
    assert {(r[1], settled[r[0]]) for r in found if r[3] is None} == {
        (i, (i % 7, 9 if i % 7 < 4 else 8)) for i in range(60)}


def test_trie_holds_every_string():
    rng = random.Random(5)
    words = {bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(500)}
    trie = PatriciaTrie()
    for w in words:
        assert trie.at(w).entry is None
        trie.at(w).entry = w
    assert all(trie.at(w).entry == w for w in words)
    assert sorted(trie.spill()) == sorted((w, w) for w in words)
