"""Targets, and what the mix takes, against a plain calculation."""

import re

import pytest

from tallyline.llm.mixing import curriculum, mixed_documents


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left, still = {}, 1.5 * sum(sizes.values()), set(order)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in still}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= 2 * sizes[s]
        still -= full
    return target


def test_mix(documents, odd_rows, sentence):
    sources = ["b", "a", "ä", None, "hot", "hot", "hot", "z"]
    rows = [(100 + k, sentence(k % 40, k), None, sources[k % 8]) for k in range(800)]
    rows += [(d, t, None, "odd") for d, t in odd_rows]
    docs = documents(rows)
    first = mixed_documents(docs)
    got = first.collect()
    assert sorted(map(str, got)) == sorted(map(str, mixed_documents(docs.repartition(7)).collect()))
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    assert len(got) == len(rows)
    for source, target in targets.items():
        of_source = [r for r in got if r.source == source]
        assert {r.source_size for r in of_source} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in of_source)
        assert sum(r.taken for r in of_source) == pytest.approx(target, abs=1)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert all(0 <= p <= 1 for r in got for p in r.positions)
    ordered = curriculum(docs.filter("source = 'hot'"), first)
    assert ordered.count() == sum(len(r.positions) for r in got if r.source == "hot")


def test_empty_table(documents):
    assert mixed_documents(documents([])).count() == 0
    assert [r.taken for r in mixed_documents(documents([(1, None), (2, " ")])).collect()] == [0, 0]


def test_asked_leans_move_sources_through_the_training(documents, sentence):
    rows = [(k, sentence(20, k), None, (None, "early", "even", "late")[k % 4]) for k in range(2_000)]
    mix = mixed_documents(documents(rows), share=1.0, weights=(1.0,), leans={"early": -1.0, "even": 0.0, "late": 1.0, None: 1.0})
    mean = {r.source: r.m for r in mix.groupBy("source").avg("position").withColumnRenamed("avg(position)", "m").collect()}
    for source, expected in {"early": 1 / 3, "even": 1 / 2, "late": 2 / 3, None: 2 / 3}.items():
        assert mean[source] == pytest.approx(expected, abs=0.02)


def test_sources_of_equal_size_and_weight(documents):
    rows = [(k, "a b c d", None, "pqrstuvw"[k % 8]) for k in range(80)]
    got = {r.source: r.target for r in mixed_documents(documents(rows)).collect()}
    assert got == pytest.approx(plain_targets(dict.fromkeys("pqrstuvw", 40)))


def test_places_follow_the_training_positions(documents, sentence):
    rows = [(k % 900, sentence(k % 30, k), None, ("a", "b", None)[k % 3]) for k in range(1_000)]
    got = mixed_documents(documents(rows)).collect()
    uses = sorted((place, position) for r in got for place, position in zip(r.places, r.positions, strict=True))
    assert [place for place, _ in uses] == list(range(len(uses)))
    assert [position for _, position in uses] == sorted(position for _, position in uses)
    assert any(len(r.places) == 2 for r in got) and all((r.taken > 0) == bool(r.places) for r in got)
