"""Passages set into random texts are found, exact and changed ones, and nothing else is."""

import random

import pytest

from tallyline.llm.passages import chains, repeated_passages


def test_planted_passages(documents, sentence):
    exact, changed = sentence(60, 1001), sentence(90, 1002).split()
    rows = []
    for k in range(40):
        inner = ""
        if k % 4 == 1:
            inner = exact
        elif k % 4 == 2:
            words = list(changed)
            words[10 + k] = "CHANGED"
            words.insert(70 - k, "new")
            inner = " ".join(words)
        rows.append((k, f"{sentence(80, k)} {inner} {sentence(50, 500 + k)}"))
    got = repeated_passages(documents([*rows, (90, None), (91, ""), (92, "short"), (None, exact)])
                            .withColumnRenamed("source", "token")).collect()
    assert {r.doc_id for r in got} == {k for k in range(3, 40) if k % 4 in (1, 2)}
    texts = {k: t.encode() for k, t in rows}
    for r in got:
        assert r.source_id < r.doc_id and r.source_id % 4 == r.doc_id % 4
        if r.doc_id % 4 == 1:
            assert texts[r.doc_id][r.start:r.end].decode() == exact == texts[r.source_id][r.source_start:r.source_end].decode()
            assert (r.words, r.likeness) == (60, 1.0)
        else:
            assert r.words >= 80


def test_passages_with_other_text_between_them(documents, sentence):
    rows, shared = [], {}
    for gap in (40, 60, 100, 200, 300, 500):
        shared[gap] = [sentence(60, gap + 1), sentence(60, gap + 2)]
        for doc_id in (gap, gap + 1):
            before, between, after = [sentence(n, 10 * doc_id + k) for k, n in enumerate((30, gap, 30), 5000)]
            rows.append((doc_id, f"{before} {shared[gap][0]}\n {between}  {shared[gap][1]} {after}"))
    texts = {k: t.encode() for k, t in rows}
    got = sorted(repeated_passages(documents(rows)).collect(), key=lambda r: (r.doc_id, r.start))
    assert [(r.doc_id, r.source_id) for r in got] == [(gap + 1, gap) for gap in shared for _ in range(2)]
    assert [texts[r.doc_id][r.start:r.end].decode() for r in got] == sum(shared.values(), [])
    assert [texts[r.source_id][r.source_start:r.source_end].decode() for r in got] == sum(shared.values(), [])


def test_passage_of_which_earlier_documents_hold_short_pieces(documents, sentence):
    rows = []
    for n in range(0, 200, 10):
        words = sentence(80, n).split()
        for k, part in enumerate((words[:47], words[34:], words, words), 1):
            rows.append((n + k, f"{sentence(40, 1000 + n + k)} {' '.join(part)} {sentence(40, 2000 + n + k)}"))
    texts = {k: t.encode() for k, t in rows}
    got = sorted(repeated_passages(documents(rows)).collect())
    assert [(r.doc_id, r.source_id) for r in got] == [(n + 4, n + 3) for n in range(0, 200, 10)]
    assert [texts[r.doc_id][r.start:r.end].decode() for r in got] == [sentence(80, n) for n in range(0, 200, 10)]


@pytest.mark.parametrize("letters", [6, 50, 200, 3_000])
def test_passages_of_long_words(documents, letters):
    """Link lists, encoded data and texts without spaces have words of any length."""
    rng = random.Random(letters)
    made = lambda words, size: " ".join("".join(rng.choices("abcdefghijklmnop", k=size)) for _ in range(words))
    rows, shared = [], {}
    for k in range(0, 40, 2):
        shared[k + 1] = made(60, letters)
        rows += [(k + n, f"{made(30, 5)} {shared[k + 1]} {made(30, 5)}") for n in range(2)]
    texts = dict(rows)
    got = repeated_passages(documents(rows)).collect()
    assert {r.doc_id: texts[r.doc_id][r.start:r.end] for r in got} == shared and len(got) == len(shared)


def test_exact_passages_match_a_plain_search(documents, sentence):
    """Every run of 61 words or more that an earlier text holds lies in a reported passage."""
    rng = random.Random(5)
    pool = [sentence(rng.randint(61, 90), 3_000 + n).split() for n in range(12)]
    texts = {k: " ".join(sum(([*sentence(rng.randint(5, 60), 100 * k + n).split(), *rng.choice(pool)] for n in range(2)), []))
             for k in range(30)}
    got = repeated_passages(documents(list(texts.items()))).collect()
    for k, text in texts.items():
        words = text.split()
        starts = [sum(len(w) + 1 for w in words[:i]) for i in range(len(words) + 1)]
        for i in range(len(words) - 60):
            run = " ".join(words[i:i + 61])
            if any(run in texts[j] for j in range(k)):
                assert any(r.doc_id == k and r.start <= starts[i] and r.end >= starts[i + 61] - 1 for r in got), (k, i)


def test_odd_tables(documents, odd_rows):
    got = repeated_passages(documents(odd_rows)).collect()
    assert [(r.doc_id, r.source_id, r.words) for r in got] == [(6, 5, 30_000)]
    assert repeated_passages(documents([])).count() == 0


def test_chains_rise_in_both_texts():
    rng = random.Random(2)
    matches = [(40 * k, 40 * k + 1000) for k in range(30)] + [(rng.randrange(1200), rng.randrange(50_000, 900_000)) for _ in range(40)]
    rng.shuffle(matches)
    assert (0, 1160, 1000, 2160) in chains(matches)
