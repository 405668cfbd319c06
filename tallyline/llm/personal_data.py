"""Finding personal data: exact rules first, boosted trees for what the rules miss.

Rules find e-mail and IP addresses, card and phone numbers. Broad generators then
propose further, overlapping spans. Gradient-boosted trees learn from the rules'
own decisions how such data looks and what stands around it: good is what a rule
accepts, bad what a check refutes, and all else is open. Open are numbers without a
country code, short local numbers after a telling word, addresses with "at" and "dot"
written out, and IP addresses of version 6. The trees see these as the rules' own forms
write them, so what they learn from the rules carries over. A threshold for each kind,
calibrated on held-out decided candidates, selects which open ones are added. All of it
runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.storage import staged

KINDS = ("email", "ip", "card", "phone")
# A match may start only at the edge of a run of its first characters or where the
# last match ended. That finds the same matches without trying every place in a run.
EDGE = r"(?:\G|(?<![{0}]))"
RULES = {
    "email": EDGE.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": EDGE.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6}"
# Broad forms: any name around an at sign or a written "(at)", also with the dots written
# out, any long number, and groups of hexadecimal digits: eight, or fewer around a double colon.
GENERATORS = {
    "email": r"[^\s@<>()\[\]]{1,64}+\s?(?:@|[(\[]at[)\]])\s?[^\s@<>()\[\],;]{3,255}+",
    "spelled": (r"(?i)(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+\s(?:at|[(\[]at[)\]])\s[\p{L}0-9-]{1,63}+"
                r"(?:\s(?:dot|[(\[]dot[)\]])\s[\p{L}0-9-]{1,63}+){1,8}+"),
    "ipv6": (r"(?<![\p{L}0-9:.])(?=[A-Fa-f:]{0,40}[0-9])(?!(?:[0-9A-Fa-f]{0,4}:){8})"
             rf"(?:(?:[0-9A-Fa-f]{{1,4}}:){{7}}[0-9A-Fa-f]{{1,4}}|(?:{HEX_GROUPS})?::(?:{HEX_GROUPS})?)(?![\p{{L}}0-9:])"),
    "number": r"[0-9(][0-9()./\x20-]{5,40}[0-9]",
}
DOTTED_HOST = r"(?:@|at[)\]]).*[\p{L}0-9]\.[\p{L}0-9]"
# What only the rules' own forms have, or only the written ones: hidden from the trees.
WRITTEN_AT = r"(?i)\s?[(\[]at[)\]]\s?|\sat\s"
WRITTEN_DOT = r"(?i)\s[(\[]?dot[)\]]?\s"
COUNTRY_CODE = r"^[0-9]{1,3}(?:[\x20.-]+|(?=\())"
AREA_CODE = r"^(?:\([0-9]{2,5}\)[\x20.-]*|[0-9]{2,5}[\x20.-]+)"
FOUR_PARTS = r"^[0-9]+(?:\.[0-9]+){3}$"
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})$"
PHONE_WORDS = r"(?i)(?:phone|tel|call|fon|fax)"
CONTEXT = r"(?i)(?:mail|contact|write|phone|tel|call|fon|card|carte|tarjeta|karte|\bip\b|server|host)"
MARK, OTHER_MARK = "\ue000", "\ue001"
CONTEXT_CHARS = 24
BLOCK_CHARS = 1_024
MOST_BINS = 512  # enough to split between any two values that a feature usually has
LEAST_PRECISION = 0.95
FEATURES = ("groups", "dots", "dashes", "brackets", "letters", "first_digit", "named",
            "touches_letter", "after_sign")


def matches(text: Column, pattern: str) -> Column:
    """``start, end, found`` of the pattern's leftmost non-overlapping matches, in code points.

    Matches are set between marks that no text holds, and the pieces between marks
    are measured: every second piece is a match.
    """
    clean = F.replace(text, F.lit(MARK), F.lit(OTHER_MARK))
    pieces = F.split(F.regexp_replace(clean, pattern, f"{MARK}$0{MARK}"), MARK)

    def spans(pieces: Column) -> Column:
        span = lambda piece, end: F.struct((end - F.length(piece)).alias("start"), end.alias("end"), piece.alias("found"))
        return F.filter(F.zip_with(pieces, running_sums(F.transform(pieces, F.length)), span), lambda _, i: i % 2 == 1)

    return F.transform(F.array(pieces), spans)[0]  # the pieces are made once and used twice


def running_sums(numbers: Column) -> Column:
    """Sums of an array up to each place. Every turn adds what stands twice as far back."""
    def add(sums: Column, turn: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), turn)
        return F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i - back), F.lit(0)))

    turns = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int"))
    return F.aggregate(turns, numbers, add)


def passes(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {"email": F.lit(True), "ip": found.rlike(IP_PARTS),
            "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(10, 15)}[kind]


def rule_spans(text: Column) -> Column:
    """All spans that the rules accept, as ``start, kind, end`` with kind a number, sorted."""
    def of(number: int, kind: str) -> Column:
        good = F.filter(matches(text, RULES[kind]), lambda m: passes(kind, m["found"]))
        return F.transform(good, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"]))
    return F.array_sort(F.concat(*[of(i, kind) for i, kind in enumerate(KINDS)]))


def block_of(at: Column) -> Column:
    return F.floor(at / BLOCK_CHARS).cast("int")


def labelled(candidates: Column, rules: Column) -> Column:
    """Each candidate ``m`` with its ``label``: 1 where a rule's span overlaps it, 0 where a check refutes it.

    The rules' spans are dealt to blocks of the text first. A candidate is shorter than a
    block, so it can only meet those of the blocks in which it starts and ends.
    """
    last = F.coalesce(F.array_max(F.transform(rules, lambda r: r["end"])), F.lit(0))
    dealt = F.transform(F.sequence(F.lit(0), block_of(last)), lambda k: F.filter(
        rules, lambda r: (r["start"] < (k + 1) * BLOCK_CHARS) & (r["end"] > k * BLOCK_CHARS)))

    def with_label(m: Column, dealt: Column) -> Column:
        meets = lambda at: F.coalesce(F.exists(F.get(dealt, block_of(at)), lambda r: (r["start"] < m["end"]) & (m["start"] < r["end"])),
                                      F.lit(False))
        return F.struct(m.alias("m"), F.when(meets(m["start"]) | meets(m["end"]), 1).when(refuted(m), 0).alias("label"))

    return F.transform(F.array(dealt), lambda dealt: F.transform(candidates, lambda m: with_label(m, dealt)))[0]


def candidate_spans(text: Column) -> Column:
    """Spans of the broad generators with what stands before and after them.

    The text around a span is looked up in blocks, as a place in a long text is slow to reach.
    """
    blocks = F.transform(F.sequence(F.lit(0), block_of(F.length(text))),
                         lambda k: F.substring(text, k * BLOCK_CHARS + 1, F.lit(BLOCK_CHARS)))

    def of(kind: str, blocks: Column) -> Column:
        def placed(m: Column) -> Column:
            first, last = F.greatest(block_of(m["start"]) - 1, F.lit(0)), block_of(m["end"])
            near = F.concat(F.get(blocks, first), F.coalesce(F.get(blocks, first + 1), F.lit("")))
            at = m["start"] - first * BLOCK_CHARS
            return F.struct(
                m["start"], m["end"], m["found"], F.lit(kind).alias("form"),
                F.substring(near, F.greatest(at - CONTEXT_CHARS, F.lit(0)) + 1, F.least(at, F.lit(CONTEXT_CHARS))).alias("before"),
                F.substring(F.get(blocks, last), m["end"] - last * BLOCK_CHARS + 1, F.lit(1)).alias("after"))

        return F.transform(matches(text, GENERATORS[kind]), placed)

    return F.transform(F.array(blocks), lambda blocks: F.concat(*[of(kind, blocks) for kind in GENERATORS]))[0]


def refuted(m: Column) -> Column:
    """Whether a check rules a candidate out: no dotted host, an IP part above 255, a date, or digits that
    fit no card or phone or lie in a word. Seven to nine digits fit a phone only after a word for one."""
    found = m["found"]
    local = F.regexp_count(found, F.lit("[0-9]")).between(7, 9) & m["before"].rlike(PHONE_WORDS)
    in_word = m["before"].rlike(r"\p{L}$") | m["after"].rlike(r"^\p{L}")
    number = F.when(found.rlike(FOUR_PARTS), ~passes("ip", found)).otherwise(
        in_word | found.rlike(DATE) | ~(passes("card", found) | passes("phone", found) | local))
    return F.when(m["form"] == "email", ~found.rlike(DOTTED_HOST)).when(m["form"] == "number", number).otherwise(False)


def with_features(candidates: DataFrame) -> DataFrame:
    """The candidate's kind as a number, and format and context features. None tells what a rule checks at
    the end: sign, digit count, checksum, part size. Phone numbers are seen without country and area code."""
    found, form = F.col("found"), F.col("form")
    digits = F.regexp_count("found", F.lit("[0-9]"))
    national = F.when(F.col("before").endswith("+"), F.regexp_replace("found", COUNTRY_CODE, "")).otherwise(found)
    shown = (F.when(form.isin("email", "spelled"), F.regexp_replace(F.regexp_replace("found", WRITTEN_AT, "@"), WRITTEN_DOT, "."))
             .when(form == "ipv6", "1.1.1.1")
             .when(digits.between(10, 13) & ~found.rlike(FOUR_PARTS), F.regexp_replace(national, AREA_CODE, "")).otherwise(national))
    kind = (F.when(form.isin("email", "spelled"), 0).when((form == "ipv6") | found.rlike(FOUR_PARTS), 1)
            .when(passes("card", found) | (digits > 15), 2).otherwise(3))
    count = lambda pattern: F.regexp_count(shown, F.lit(pattern)).cast("double")
    return candidates.select(
        "*", kind.alias("kind"), count("[0-9]+").alias("groups"), count(r"\.").alias("dots"), count("-").alias("dashes"),
        count(r"[()]").alias("brackets"), count(r"\p{L}").alias("letters"),
        F.coalesce(F.regexp_extract(shown, "[0-9]", 0).try_cast("double"), F.lit(-1.0)).alias("first_digit"),
        F.col("before").rlike(CONTEXT).cast("double").alias("named"),
        (F.col("before").rlike(r"\p{L}$") | F.col("after").rlike(r"^\p{L}")).cast("double").alias("touches_letter"),
        F.col("before").rlike(r"[=#/:_]\s?$").cast("double").alias("after_sign"))


def fit_trees(candidates: DataFrame):
    """Boosted trees and a threshold for each kind, or None where the candidates hold one class only.

    They learn from all decided candidates. Those with equal features count as one row with
    their number as its weight, so the trees read few rows however many candidates there are.
    One in five is held out, and a kind's threshold is the lowest score from which on 95% of
    its held-out ones are what the rules accept. A kind without such a score gets none.
    """
    fold = F.pmod(F.xxhash64("found", "before"), F.lit(5))
    columns = [*FEATURES, "kind", "label", "held_out"]
    decided = (candidates.filter("label IS NOT NULL").withColumn("held_out", fold == 0)
               .groupBy(*columns).agg(F.count("*").cast("double").alias("weight")).sortWithinPartitions(*columns).cache())
    kinds = {(r.label, r.held_out) for r in decided.select("label", "held_out").distinct().collect()}
    if len(kinds) < 4:
        decided.unpersist()
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=12, maxDepth=3, maxBins=MOST_BINS, seed=1)
    model = trees.fit(assembler.transform(decided.filter("NOT held_out")).select("features", "label", "weight"))
    scored = score(model, decided.filter("held_out"))
    by_score = (scored.groupBy("kind", (F.floor(F.col("score") * 100) / 100).alias("score"))
                .agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("all")).collect())  # at most 101 rows for each kind
    thresholds = {}
    for kind in range(len(KINDS)):
        good = total = 0
        for row in sorted((r for r in by_score if r.kind == kind), key=lambda r: -r.score):
            good, total = good + row.good, total + row["all"]
            if good >= LEAST_PRECISION * total:
                thresholds[kind] = row.score
    decided.unpersist()
    return (model, thresholds) if thresholds else None


def score(model, candidates: DataFrame) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
    return model.transform(vectors).withColumn("score", vector_to_array("probability")[1])


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, rule_spans, added_spans`` for every row of ``docs``.

    Spans are arrays of ``start, kind, end`` in code points, end exclusive, where
    kind counts email, ip, card, phone from 0. Added spans never overlap a rule's
    span. A null or empty text has no spans; rows with a null or repeated doc_id are
    separate documents; an empty table gives an empty result. Other columns are not
    read.
    """
    text = F.coalesce("text", F.lit(""))
    found = staged(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                               rule_spans(text).alias("rule_spans"), candidate_spans(text).alias("candidates")),
                   "personal-data")
    wide = (found.select("row", F.explode(labelled(F.col("candidates"), F.col("rule_spans"))).alias("c"))
            .select("row", "c.m.*", "c.label"))
    candidates = with_features(wide)
    fitted = fit_trees(candidates)
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if fitted is None:
        return found.select("doc_id", "rule_spans", nothing.alias("added_spans"))
    model, thresholds = fitted
    enough = F.get(F.array(*[F.lit(thresholds.get(k)).cast("double") for k in range(len(KINDS))]), F.col("kind"))
    added = (score(model, candidates.filter("label IS NULL")).filter(F.col("score") >= enough)
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added_spans")))
    return found.join(added, "row", "left").select("doc_id", "rule_spans", F.coalesce("added_spans", nothing).alias("added_spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; spans may overlap."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, s):
        kept = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        new = F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                       F.concat(done["out"], kept, F.element_at(names, s["kind"] + 1)).alias("out"))
        return F.when(s["end"] > done["at"], new).otherwise(done)

    return F.aggregate(F.array_sort(spans), start, step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
