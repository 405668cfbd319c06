"""Linked groups against a comparison of all pairs."""

import random
import re

from tallyline.llm.components import connected_components
from tallyline.llm.jaccard_join import Index, linked_documents, searches


def shingle_set(text):
    words = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
             for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(rows):
    sets = {}
    for doc_id, text in rows:
        sets.setdefault(doc_id, []).append(shingle_set(text))
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and any(x and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in ids}


def test_groups_equal_those_of_all_pairs(documents, sentence):
    rng = random.Random(7)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a  B"), (6, "a b c"), (7, "Ä b"), (8, "ä b"), (9, "one")]
    shared = sentence(120, 99)
    for base in range(14):  # chains of edits, and a passage that unlike texts share
        words = sentence(rng.choice([8, 20, 90, 400]), base).split()
        for _ in range(14):
            rows.append((len(rows) + 1, " ".join(words) + (f" {shared}" if base % 4 == 0 else "")))
            for _ in range(rng.randint(0, 1 + len(words) // 45)):
                words[rng.randrange(len(words))] = f"w{rng.random()}"
    rows.append((len(rows) + 1, sentence(20_000, 5)))
    rng.shuffle(rows)
    got = linked_documents(documents(rows).withColumnRenamed("source", "token")).collect()
    expected = all_pairs(rows)
    assert len(set(expected.values())) < len(rows) - 60
    texts = dict(rows)
    assert sorted(map(tuple, got)) == sorted((d, len(shingle_set(texts[d])), expected[d]) for d, _ in rows)


def test_large_blocks_are_searched_in_cells(documents, sentence):
    rng = random.Random(11)
    rows, shared = [], sentence(60, 98)
    for base in range(6):  # chains of edits that grow, with a passage that joins all of them in one block
        words = sentence(70, 200 + base).split()
        for k in range(25):
            rows.append((len(rows) + 1, f"{shared} {' '.join(words)}"))
            words[rng.randrange(len(words))] = f"w{rng.random()}"
            words += sentence(rng.randint(0, 12), 1000 * base + k).split()
    rng.shuffle(rows)
    got = linked_documents(documents(rows), cell_shingles=2_000).collect()
    assert {r.doc_id: r.component_id for r in got} == all_pairs(rows)


def test_partners_meet_in_a_search():
    cells = [0, 1, 2, 1, 3, 2, 4, 1]
    for a in range(1, 128):
        for b in range(a, 128):
            if 100 * a >= 75 * b:
                assert {*searches(a, 1000 + a, cells)} & {*searches(b, 2000 + b, cells)}


def test_odd_and_empty_tables(documents, odd_rows):
    got = linked_documents(documents(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r.component_id for r in got if r.doc_id in (5, 6)} == {5}
    assert linked_documents(documents([])).count() == 0


def test_index_finds_all_that_reach_the_overlap():
    rng = random.Random(8)
    sets = [rng.sample(range(60), rng.randint(1, 50)) for _ in range(300)]
    index = Index()
    for k, tokens in enumerate(sets):
        index.add(k, tokens)
    for tokens in sets[:60]:
        for overlap in (1, 5, 20, 40):
            assert index.reaching(tokens, overlap) == [k for k, s in enumerate(sets) if len({*s} & {*tokens}) >= overlap]


def test_components_of_a_long_path(spark):
    rng = random.Random(9)
    names = rng.sample(range(10_000), 300)
    edges = [(a, b) for k, (a, b) in enumerate(zip(names, names[1:])) if k % 100 != 99]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: min(names[k // 100 * 100:k // 100 * 100 + 100]) for k, n in enumerate(names)}
