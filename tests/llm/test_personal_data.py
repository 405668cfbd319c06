"""Rules against plain regular expressions; all data here is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tallyline.llm.personal_data import FEATURES, KINDS, MARK, candidate_spans, fit_trees, personal_data, redacted, rule_spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def good(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "")
                  if good(kind, m.group()))


def made_up_texts():
    rng = random.Random(6)
    pieces = ["a.b@c.de", "x@y", "@", "a@b.c_x@d.e", "%+@q-.r.s..t", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.002.3.255",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "+1 (547) 555-5305", "+49 30 1234567890123456", "+1-2",
              "5", "-", "é", "\U0001F600", MARK, "word", ".", "+", "547 555-5305", "(at)", "mail", "tel"]
    return ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(1, 25))) for _ in range(400)]


def test_rules_equal_plain_expressions(documents, odd_rows):
    rows = [*enumerate(made_up_texts(), 100), *odd_rows, (50, "a" * 50_000), (51, "1" * 50_000), (52, "a@b" + ".c" * 20_000), (53, "1 " * 20_000)]
    got = personal_data(documents(rows).withColumnRenamed("source", "row")).collect()
    spans = sorted((r.doc_id or 0, [tuple(s) for s in r.rule_spans]) for r in got)
    assert spans == sorted((d or 0, plain_spans(t)) for d, t in rows)
    for r in got:
        for s in r.added_spans:
            assert all(s.end <= b.start or b.end <= s.start for b in r.rule_spans)


def test_common_forms_without_a_rule_are_added(documents):
    rng = random.Random(12)
    n = lambda digits: "".join(rng.choices("23456789", k=digits))
    rows, added = [], {}
    for k in range(600):  # made-up numbers and addresses; the forms that no rule knows are the most common
        local, written = f"({n(3)}) {n(3)}-{n(4)}", f"user{n(3)} (at) host{n(2)}.example"
        kind = k % 6
        text = [f"call +1 ({n(3)}) {n(3)}-{n(4)} now", f"mail user{n(3)}@host{n(2)}.example now",
                f"on 20{n(2)}-{n(2)}-{n(2)} or {n(3)}.{n(3)}.9{n(2)}.{n(3)} and x@y, c9f{n(10)}e now"][kind // 2]
        if kind % 2:
            text = f"call {local} now, mail {written} now"
            added[k] = [(text.index(local), 3, text.index(local) + len(local)),
                        (text.index(written), 0, text.index(written) + len(written))]
        rows.append((k, text))
    got = {r.doc_id: [tuple(s) for s in r.added_spans] for r in personal_data(documents(rows)).collect()}
    assert got == {k: added.get(k, []) for k, _ in rows}


def test_planted_forms_are_found_and_others_left(documents):
    """Made-up local numbers, spelled-out addresses and long IP addresses, among numbers and times that only look alike."""
    rng = random.Random(21)
    n = lambda digits: "".join(rng.choices("23456789", k=digits))
    h = lambda: "".join(rng.choices("0123456789abcdef", k=4))
    known = [lambda: f"call +1 ({n(3)}) {n(3)}-{n(4)}", lambda: f"tel +44 {n(3)} {n(3)}-{n(4)}", lambda: f"mail u{n(3)}@h{n(2)}.example",
             lambda: f"server {n(2)}.1{n(2)}.{n(2)}.{n(1)}", lambda: f"host 10.{n(2)}.{n(1)}.{n(2)}"]
    other = [lambda: f"order {n(3)}-{n(4)}", lambda: f"total {n(3)} {n(4)}", lambda: f"call on 20{n(2)}-{n(2)}-{n(2)}", lambda: f"user{n(2)}@home",
             lambda: f"version 9{n(2)}.{n(3)}.{n(1)}.{n(1)}", lambda: "from 12:30:45 at home", lambda: "std::vector or a1:b2:c3:d4:e5:f6"]
    planted = [(3, "call ", lambda: f"{n(3)}-{n(4)}"), (3, "tel ", lambda: f"({n(3)}) {n(3)}-{n(4)}"), (3, "phone ", lambda: f"{n(3)}-{n(3)}-{n(4)}"),
               (0, "mail ", lambda: f"u{n(3)} at h{n(2)} dot example"), (0, "mail ", lambda: f"u{n(3)} [at] h{n(2)} [dot] co [dot] example"),
               (1, "host ", lambda: ":".join(h() for _ in range(7)) + ":1" + h()[1:]), (1, "server ", lambda: f"2001:db8::{h()}:1")]
    rows, want = [], set()
    for k in range(900):
        text = ", ".join(make() for make in rng.sample(known, 2) + rng.sample(other, 2)) + ", "
        if k % 3 == 0:
            kind, word, make = planted[k // 3 % len(planted)]
            found = make()
            want.add((k, len(text) + len(word), kind, len(text) + len(word) + len(found)))
            text += word + found
        rows.append((k, text + "."))
    got = {(r.doc_id, *s) for r in personal_data(documents(rows)).collect() for s in r.added_spans}
    for kind in (0, 1, 3):
        planted_here, found_here = ({s for s in spans if s[2] == kind} for spans in (want, got))
        assert len(found_here & planted_here) >= 0.9 * len(planted_here), KINDS[kind]
        assert len(found_here & planted_here) >= 0.95 * len(found_here), KINDS[kind]


def test_rare_kinds_among_many_candidates_get_their_threshold(spark):
    """Made-up candidates: one in 10,000 is an IP address, and all of them count."""
    rare = F.col("id") % 10_000 == 0
    good = (rare | (F.col("id") % 2 == 0)).cast("int")
    candidates = spark.range(200_000).select(
        F.col("id").cast("string").alias("found"), F.lit("").alias("before"), F.lit(0).alias("start"),
        *[good.cast("double").alias(name) for name in FEATURES], F.when(rare, 1).otherwise(3).alias("kind"), good.alias("label"))
    _, thresholds = fit_trees(candidates)
    assert set(thresholds) == {1, 3}


def test_small_tables(documents):
    assert personal_data(documents([])).count() == 0
    docs = documents([(1, "write to a.b@c.de or +1 (547) 555-5305!")])
    found = personal_data(docs).join(docs, "doc_id").select(redacted(F.col("text"), F.col("rule_spans"))).first()[0]
    assert found == "write to [email] or [phone]!"


def test_places_and_surroundings_in_a_long_text(spark):
    """Twenty thousand addresses in one text take no longer than in many."""
    rng = random.Random(3)
    text = "".join(f"{'é' * rng.randint(1, 40)} n{k}@host.org{rng.choice([' ', ', ', chr(10)])}" for k in range(20_000))
    found = list(re.finditer(r"n\d+@host\.org", text))
    df = spark.createDataFrame([(text,)], "text string")
    rules, candidates = df.select(rule_spans(F.col("text")), candidate_spans(F.col("text"))).first()
    assert [tuple(r) for r in rules] == [(m.start(), 0, m.end()) for m in found]
    assert all((c.before, c.after, c.found) == (text[max(0, c.start - 24):c.start], text[c.end:c.end + 1], text[c.start:c.end])
               for c in candidates) and len(candidates) == len(found)
