"""Gradients against differences, and accuracy on documents that never taught."""

import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.language_id import LanguageNetwork, fit_languages, held_out, predict_languages


def test_gradients():
    rng = np.random.default_rng(1)
    network = LanguageNetwork(["a", "b", "c"])
    segments, labels = rng.integers(0, 256, (6, 9)).astype(np.uint8), rng.integers(0, 3, 6)
    loss = lambda: -np.log(network.position_probabilities(segments)[:, labels, np.arange(6)].astype(float)).mean()
    parts = [network.directions[0].p, network.directions[1].p, network.out]
    for p in parts:
        p.update({k: v.astype(float) for k, v in p.items()})
    for p, grads in zip(parts, network._gradients(segments, labels)):
        for name, g in grads.items():
            for place in [np.unravel_index(np.abs(g).argmax(), g.shape)]:
                p[name][place] += 1e-2
                up = loss()
                p[name][place] -= 2e-2
                down = loss()
                p[name][place] += 1e-2
                assert abs((up - down) / 2e-2 - g[place]) < 0.05 * abs(g[place]) + 1e-4


def test_held_out_accuracy(documents, odd_rows):
    rng = random.Random(3)
    syllables = {"en": ["the", "ing", "er", "on"], "de": ["sch", "ein", "ü", "keit"], "fr": ["eau", "é", "que", "oi"]}
    rows = []
    for k in range(600):
        lang = rng.choice([*syllables])
        rows.append((k + 100, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(5, 60))), lang, "s"))
    docs = documents(rows)
    network = fit_languages(docs, 100)
    tested = docs.filter(held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    got = predict_languages(tested, network).join(tested, "doc_id").collect()
    assert len(got) > 80 and np.mean([r.lang_pred == r.lang for r in got]) > 0.97
    odd = predict_languages(documents([*odd_rows, (50, "12 ?!")]), network).collect()
    assert len(odd) == len(odd_rows) + 1
    assert {r.lang_pred for r in odd if r.doc_id in (1, 2, 3, 50)} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd)


def test_without_labels(documents):
    docs = documents([(1, "some text")])
    assert fit_languages(docs) is None
    assert predict_languages(docs, None).first().lang_pred == "und"
    assert predict_languages(documents([]), None).count() == 0
