"""Finding passages that documents share, also where a few words were changed.

Texts are compared by seeds: hashes of six words in a row, of which the smallest in
every window of twelve is kept. Each seed's matches lead to the first document that
holds it, so a passage in very many documents costs one match for each of them. That
document may hold only a short piece, so they also lead to the first document that
holds the same 50 words around the seed. The
matches of two documents are chained in order, with a cost for gaps, and the chained
stretches are aligned word by word. A stretch that is not alike as a whole, as where
other text stands between two shared passages, gives the parts that are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.jaccard_join import FACTOR
from tallyline.llm.perfect_hash import mixed
from tallyline.llm.storage import staged, written
from tallyline.session import delete_own_folder, fresh_dir

SEED_WORDS = 6
WINDOW = 12
GAP_COST = 6 / 1000
# Bytes of text that are looked at beyond the outer matches: the least of these that hold enough words.
MARGINS = [700 * 4 ** k for k in range(8)]
MARGIN_WORDS = 64
LEAST_WORDS = 50
LEAST_LIKENESS = 0.8
WORDS_BEFORE = 22  # of the 50 around a seed; they lie about its middle
GIVE_UP = 8

INVERSE = np.uint64(pow(int(FACTOR), -1, 2 ** 64))
HASHED_BYTES = 1 << 16
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64), 4)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def wide_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of 50 words, from differences of one running sum."""
    powers = np.full(len(hashes), FACTOR).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    runs = sums[LEAST_WORDS:] - sums[:-LEAST_WORDS]
    return mixed(runs * np.full(len(runs), INVERSE).cumprod(), 2)


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of a fixed odd number and of its inverse."""
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base).cumprod()]) for base in (FACTOR, INVERSE))


def hashed_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, from differences of one running sum over a text's bytes.

    Long texts are taken in parts of whole words, so memory stays small.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + HASHED_BYTES, "right")))
        part = text[starts[i]:ends[j - 1]]
        up, down = powers(max(HASHED_BYTES, 1 << len(part).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        first = starts[i:j] - starts[i]
        out[i:j] = (sums[ends[i:j] - starts[i]] - sums[first]) * down[first]
        i = j
    return mixed(out, 3)


def packed_spots(starts: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    """Where seeds lie, each in one number: its word, its byte (31 bits) and the margin it needs (3 bits).

    Words differ much in length: those of link lists or of texts without spaces can take
    hundreds of bytes. So distances are counted in words, and margins hold a number of words.
    """
    edges = np.append(starts, size)
    before = starts[chosen] - starts[np.maximum(chosen - MARGIN_WORDS, 0)]
    after = edges[np.minimum(chosen + MARGIN_WORDS, len(starts))] - starts[chosen]
    margin = np.searchsorted(MARGINS[:-1], np.maximum(before, after))
    return chosen << 34 | starts[chosen] << 3 | margin


def unpacked(spot: int) -> tuple[int, int, int]:
    """Word, byte and margin in bytes."""
    return spot >> 34, spot >> 3 & (1 << 31) - 1, MARGINS[spot & 7]


def seeds(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and packed spots of a text's seeds, and 32-bit hashes of the 50 words around them.

    Every 17 words in a row hold a seed. Where the text ends within the 50 words, their hash is 0.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    count = len(starts) - SEED_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
    hashes = hashed_words(data, starts, ends)
    out = hashes[:count].copy()
    for k in range(1, SEED_WORDS):
        out = out * FACTOR + hashes[k:count + k]
    out = mixed(out, 1)
    if count <= WINDOW:
        chosen = np.array([out.argmin()])
    else:
        windows = np.lib.stride_tricks.sliding_window_view(out, WINDOW)
        chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    around = np.zeros(len(chosen), np.int32)
    if len(starts) >= LEAST_WORDS:
        wide = wide_hashes(hashes).astype(np.uint32).view(np.int32)
        at = chosen - WORDS_BEFORE
        inside = (at >= 0) & (at < len(wide))
        around[inside] = wide[at[inside]]
    return out[chosen], packed_spots(starts, chosen, len(data)), around


class Fenwick:
    """The best (score, item) of a growing prefix."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            if entry > self.best[place]:
                self.best[place] = entry
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        out = (0.0, -1)
        while place:
            out = max(out, self.best[place])
            place &= place - 1
        return out


def chains(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Stretches (start, last, source start, source last) of the best chains of matches.

    A match scores 1, and a step to the next has a cost for every word that it moves on
    in either text. Along a chain both positions rise.
    """
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))  # of one place, no two can follow each other
    rank = {y: k + 1 for k, y in enumerate(sorted({y for _, y in matches}))}
    tree = Fenwick(len(rank))
    scores, before = [], []
    for i, (x, y) in enumerate(matches):
        reached, last = tree.up_to(rank[y] - 1)
        gain = reached - GAP_COST * (x + y)
        if last < 0 or gain <= 0:
            gain, last = 0.0, -1
        scores.append(1 + gain)
        before.append(last)
        tree.put(rank[y], (scores[i] + GAP_COST * (x + y), i))
    used, out = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        if used[i]:
            continue
        last = first = i
        while first >= 0 and not used[first]:
            used[first] = True
            start, first = first, before[first]
        out.append((matches[start][0], matches[last][0], matches[start][1], matches[last][1]))
    return out


def extended(a: list[bytes], b: list[bytes]) -> tuple[int, int]:
    """How far two texts run alike from their starts; single words may be changed, added or left out."""
    i = 0
    for word, other in zip(a, b):  # most runs are equal up to where they end
        if word != other:
            break
        i += 1
    j = good_i = good_j = i
    missed = 0
    size, other_size = len(a), len(b)
    while i < size and j < other_size and missed < GIVE_UP:
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            good_i, good_j, missed = i, j, missed and missed - 1
            continue
        missed += 2
        if a[i + 1:i + 3] == b[j:j + 2] and other_size > j + 1:
            i += 1
        elif a[i:i + 2] == b[j + 1:j + 3] and size > i + 1:
            j += 1
        else:
            i, j = i + 1, j + 1
    return good_i, good_j


def common_words(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    where: dict[bytes, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        if hit := row & where.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _seed_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        hashes, spots, around = seeds(text or "")
        for token, spot, wide in zip(hashes.view(np.int64).tolist(), spots.tolist(), around.tolist()):
            yield token, wide, doc_id, spot


def _chain_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (doc_id, source_id, spot, source_spot) come sorted by the pair."""
    for (doc_id, source_id), found in groupby(rows, lambda r: r[:2]):
        spots = [(r[2], r[3]) for r in found]
        if len(spots) == 1:  # as most are
            (_, start, room), (_, source_start, source_room) = map(unpacked, spots[0])
            yield doc_id, source_id, start, start, source_start, source_start, max(room, source_room)
            continue
        own, source = ({spot >> 34: spot for spot in side} for side in zip(*spots))
        for start, last, source_start, source_last in chains([(a >> 34, b >> 34) for a, b in spots]):
            (_, start, room), (_, last, more) = unpacked(own[start]), unpacked(own[last])
            (_, source_start, source_room), (_, source_last, source_more) = unpacked(source[source_start]), unpacked(source[source_last])
            yield doc_id, source_id, start, last, source_start, source_last, max(room, more, source_room, source_more)


def rising(values: list[int]) -> list[int]:
    """Places of the longest strictly rising subsequence."""
    tails, last, before = [], [], []
    for k, value in enumerate(values):
        at = bisect_left(tails, value)
        before.append(last[at - 1] if at else -1)
        tails[at:at + 1], last[at:at + 1] = [value], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def alike_runs(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int, int]]:
    """Stretches (start, end, other start, other end) in which two texts run alike, in order in both.

    They start from six words in a row that both hold, of which as many as possible
    in the same order are used, and go on both ways as far as the texts run alike.
    """
    grams = lambda words: zip(*(words[k:] for k in range(SEED_WORDS)))
    places: dict[tuple, int] = {}
    for j, gram in enumerate(grams(b)):
        places.setdefault(gram, j)
    met = [(i, places[gram]) for i, gram in enumerate(grams(a)) if gram in places]
    runs, from_a, from_b = [], 0, 0
    for i, j in (met[k] for k in rising([j for _, j in met])):
        if i < from_a or j < from_b:
            continue
        ahead, other_ahead = extended(a[i:], b[j:])
        back, other_back = extended(a[from_a:i][::-1], b[from_b:j][::-1])
        from_a, from_b = i + ahead, j + other_ahead
        runs.append((i - back, from_a, j - other_back, from_b))
    return runs


def alike_parts(a: list[bytes], b: list[bytes]) -> list[tuple[int, int, int, int, int]]:
    """The passages (start, end, other start, other end, common words) in two texts that are not alike as a whole.

    Neighbouring runs make one passage where it is still alike with the text between
    them. Of all ways to join them, the one that keeps the most common words is taken.
    """
    runs = alike_runs(a, b)
    if not runs:
        return []
    start, end, other_start, other_end = np.array(runs).T
    common = np.array([common_words(a[r[0]:r[1]], b[r[2]:r[3]]) for r in runs])
    sums = np.concatenate([[0], common.cumsum()])
    best, first = np.zeros(len(runs) + 1, np.int64), []
    for k in range(len(runs)):
        shared = sums[k + 1] - sums[:k + 1]
        words = end[k] - start[:k + 1] + other_end[k] - other_start[:k + 1]
        kept = np.where((shared >= LEAST_WORDS) & (2 * shared >= LEAST_LIKENESS * words), best[:k + 1] + shared, -1)
        at = int(kept.argmax())
        first.append(at if kept[at] > best[k] else None)
        best[k + 1] = max(best[k], kept[at])
    out, k = [], len(runs) - 1
    while k >= 0:
        if (at := first[k]) is None:
            k -= 1
            continue
        out.append((*map(int, (start[at], end[k], other_start[at], other_end[k], sums[k + 1] - sums[at])),))
        k = at - 1
    return out[::-1]


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end, in bytes."""
    blank = np.concatenate([[True], SPACE[np.frombuffer(text, np.uint8)], [True]])
    return np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])


def _align_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Aligned passages of rows that hold both stretches with the text around them."""
    for doc_id, source_id, start, last, source_start, source_last, _, *parts in rows:
        left, inner, right, source_left, source_inner, source_right = [(p or b"").lower() for p in parts]
        a, b = right.split(), source_right.split()
        ahead, source_ahead = extended(a, b)
        c, d = left.split()[::-1], source_left.split()[::-1]
        back, source_back = extended(c, d)
        between = inner.split()
        source_between = between if source_inner == inner else source_inner.split()
        words = [*c[:back][::-1], *between, *a[:ahead]]
        source_words = [*d[:source_back][::-1], *source_between, *b[:source_ahead]]
        if min(len(words), len(source_words)) < LEAST_WORDS:
            continue
        common = len(words) if words == source_words else common_words(words, source_words)
        if common < LEAST_WORDS:
            continue
        alike = 2 * common / (len(words) + len(source_words))
        from_, source_from = start - reach(left, back, True), source_start - reach(source_left, source_back, True)
        if alike >= LEAST_LIKENESS:
            yield (doc_id, from_, last + reach(right, ahead, False), source_id, source_from,
                   source_last + reach(source_right, source_ahead, False), common, alike)
            continue
        starts, ends = word_edges((left + inner + right)[len(left) - start + from_:])
        source_starts, source_ends = word_edges((source_left + source_inner + source_right)[len(source_left) - source_start + source_from:])
        for i, end, j, source_end, common in alike_parts(words, source_words):
            yield (doc_id, from_ + int(starts[i]), from_ + int(ends[end - 1]), source_id, source_from + int(source_starts[j]),
                   source_from + int(source_ends[source_end - 1]), common, 2 * common / (end - i + source_end - j))


def reach(text: bytes, words: int, backward: bool) -> int:
    """Bytes that the last (or first) words of a text take, with the blanks between them and its edge."""
    if not words:
        return 0
    if backward:
        rest = text.rsplit(maxsplit=words)
        kept = len(rest[0]) + text.index(rest[0]) if len(rest) > words else len(text) - len(text.lstrip())
        return len(text[kept:].lstrip())
    rest = text.split(maxsplit=words)
    return len(text[:len(text) - len(rest[-1])].rstrip()) if len(rest) > words else len(text.rstrip())


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds as well.

    ``doc_id, start, end, source_id, source_start, source_end, words, likeness``: the
    passage's bytes in the UTF-8 text (end exclusive), the same in the document with
    the smaller id, the words they have in common, and 2 * words over both lengths
    (0.8 or more). Case does not count.

    Null and short texts have no passages. Rows without doc_id are left out, as a
    passage is reported by ids; rows that share one count as one document. An empty
    table gives an empty result. Other columns are not read.
    """
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    spark = docs.sparkSession
    seeds_path, shared_path = fresh_dir(spark, "seeds"), fresh_dir(spark, "shared-seeds")
    found = written(map_rows(texts, _seed_rows, "token long, wide int, doc_id long, spot long"), seeds_path)
    first = (found.groupBy("token").agg(F.min(F.struct("doc_id", "spot")).alias("first"), F.max("doc_id").alias("last_id"))
             .filter("first.doc_id < last_id")
             .select("token", F.col("first.doc_id").alias("source_id"), F.col("first.spot").alias("source_spot")))
    shared = written(found.join(first, "token"), shared_path)
    delete_own_folder(spark, seeds_path)
    # Only where the seed's first document has other words around it is there a second one to look at.
    wider = (shared.filter("wide <> 0").groupBy("token", "wide")
             .agg(F.min(F.struct("doc_id", "spot")).alias("first"), F.max("doc_id").alias("last_id"), F.min("source_id").alias("source_id"))
             .filter("first.doc_id < last_id AND first.doc_id > source_id").select("token", "wide", "first"))
    matches = (shared.select("doc_id", "source_id", "spot", "source_spot")
               .union(shared.join(wider, ["token", "wide"]).select("doc_id", "first.doc_id", "spot", "first.spot"))
               .filter("doc_id > source_id").repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id"))
    chained = staged(map_rows(matches, _chain_rows, "doc_id long, source_id long, start long, last long, "
                                                    "source_start long, source_last long, margin long"), "chains")
    delete_own_folder(spark, shared_path)
    data = texts.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("data"))

    def around(start: str, last: str):
        """The text before the first match, between the first and the last, and after the last."""
        a, b = F.col(start).cast("int"), F.col(last).cast("int")
        margin = F.col("chain.margin").cast("int")
        from_ = F.greatest(a - margin, F.lit(0))
        return [F.substring("data", from_ + 1, a - from_), F.substring("data", a + 1, b - a),
                F.substring("data", b + 1, margin)]

    asked = (chained.select(F.col("doc_id").alias("id"), F.lit(True).alias("own"), F.struct(chained.columns).alias("chain"))
             .union(chained.select("source_id", F.lit(False), F.struct(chained.columns))))
    cut = asked.join(data, "id").select("chain", "own", F.struct(
        *[F.when(F.col("own"), x).otherwise(y).alias(n) for n, x, y in
          zip(("before", "inner", "after"), around("chain.start", "chain.last"), around("chain.source_start", "chain.source_last"))]
    ).alias("cut"))
    pairs = (cut.groupBy("chain").agg(F.first(F.when(F.col("own"), F.col("cut")), True).alias("a"),
                                      F.first(F.when(~F.col("own"), F.col("cut")), True).alias("b"))
             .select("chain.*", *[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in "ab"
                                  for part in ("before", "inner", "after")]))
    return map_rows(pairs, _align_rows, "doc_id long, start long, end long, source_id long, source_start long, "
                                        "source_end long, words long, likeness double")
