"""Joining texts whose word shingles overlap, and grouping them by their links.

Two documents link when the Jaccard likeness of their sets of five-word shingles is
at least 0.75. The sets themselves are searched by T-occurrence: a document's short
inverted lists are merged with a heap, its long ones are only probed, and what
reaches the overlap T is a partner (DivideSkip).

The search is spread over the cluster by blocks. A block holds the documents that
could link at all, which small samples of their shingles decide:

* Equal sets are one class, and one document stands for it from then on.
* The sample is a set's 64 smallest hashes. Two linked sets share at least 18 of
  them, but for a chance under 1e-15 (or a count that follows from the sizes, for
  small sets). A document with fewer shared hashes has no partner.
* Of a document's shared hashes in order of their frequency, the first few are
  enough to meet every partner. Documents that meet form a block.
* A block with too many shingles for one task is dealt into cells of similar set
  sizes. Every two cells that can hold partners are searched together, and the
  groups found are joined where they share a document.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.components import connected_components
from tallyline.llm.perfect_hash import mixed
from tallyline.llm.storage import staged

WORDS = 5
SAMPLE = 64
LEAST_SHARED = 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)
KEPT_WORDS = 500_000
FEW_NUMBERS = 1_000
CELL_SHINGLES = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words; those met first are kept."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are runs of other characters than ASCII white space, with A-Z in lower
    case. A text with fewer words has its whole sequence as one shingle.
    """
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    out = hashes[:len(hashes) - width + 1] + np.uint64(width)
    for k in range(1, width):
        out = out * FACTOR + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mixed(out, 0))


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """100 * intersection >= 75 * union, for sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < 75 * len(b):
        return False
    at = b.searchsorted(a)
    at[at == len(b)] = 0
    shared = int(np.count_nonzero(b[at] == a))
    return 100 * shared >= 75 * (len(a) + len(b) - shared)


class Index:
    """Inverted lists over documents, given as numbers in ascending order."""

    def __init__(self):
        self.lists: dict[int, array] = {}

    def add(self, number: int, tokens: list[int]) -> None:
        for t in tokens:
            if (found := self.lists.get(t)) is None:
                self.lists[t] = array("q", (number,))
            else:
                found.append(number)

    def reaching(self, tokens: list[int], overlap: int) -> list[int]:
        """Documents that hold at least ``overlap`` of the tokens."""
        lists = sorted(filter(None, map(self.lists.get, tokens)), key=len)
        if len(lists) < overlap:
            return []
        # The longest lists are set aside; a partner is on enough of the short ones.
        aside = min(overlap - 1, int(overlap / (0.01 * np.log2(len(lists[-1]) + 1) + 1)))
        found, counts = np.unique(merged(lists[:len(lists) - aside]), return_counts=True)
        for left, numbers in zip(range(aside, 0, -1), lists[len(lists) - aside:]):
            if left % 16 == 0 or left == aside:  # who cannot reach the overlap any more is not probed
                hopeful = counts + left >= overlap
                found, counts = found[hopeful], counts[hopeful]
                if not len(found):
                    break
            numbers = np.frombuffer(numbers, np.int64)
            at = numbers.searchsorted(found)
            at[at == len(numbers)] = 0
            counts += numbers[at] == found
        return found[counts >= overlap].tolist()


def merged(lists: list[array]) -> np.ndarray:
    """All numbers of sorted lists in order. Where they are many, a heap gives the two shortest lists to merge next."""
    if sum(map(len, lists)) < FEW_NUMBERS:
        return np.fromiter(heapq.merge(*lists), np.int64)
    heap = [(len(numbers), k, np.frombuffer(numbers, np.int64)) for k, numbers in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, a = heapq.heappop(heap)
        both = np.concatenate([a, heap[0][2]])
        both.sort(kind="stable")  # two sorted runs: this merges them
        heapq.heapreplace(heap, (len(both), k, both))
    return heap[0][2]


class Group:
    """Linked documents of a block: an index of them, and some that stand for the others."""

    def __init__(self):
        self.index, self.leaders, self.members = Index(), [], []


def block_components(documents: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """(doc_id, smallest linked id) of one block's documents, given by ascending set size.

    A document that links with one of a group's leaders needs no search in that
    group. Otherwise the group's index is searched, and a document found that way
    becomes a leader too.
    """
    sets = [tokens for _, tokens in documents]
    loose, groups = Index(), []
    is_loose = [True] * len(documents)
    for number, tokens in enumerate(sets):
        values = tokens.tolist()
        least = -(-75 * len(tokens) // 100)  # no earlier set is larger, so a partner shares this many
        joined = []
        for group in groups:
            if any(linked(sets[k], tokens) for k in group.leaders):
                joined.append(group)
            elif any(linked(sets[k], tokens) for k in group.index.reaching(values, least)):
                group.leaders.append(number)
                joined.append(group)
        partners = [k for k in loose.reaching(values, least) if is_loose[k] and linked(sets[k], tokens)]
        if not joined and not partners:
            loose.add(number, values)
            continue
        target = max(joined, key=lambda g: len(g.members), default=None)
        if target is None:
            target = Group()
            target.leaders.append(number)
            groups.append(target)
        new = [*partners, number]
        for group in joined:
            if group is not target:
                groups.remove(group)
                target.leaders += group.leaders
                new += group.members
        for k in sorted(new):
            is_loose[k] = False
            target.members.append(k)
        if any(k < number for k in new):  # lists must stay in order
            target.index = Index()
            for k in sorted(target.members):
                target.index.add(k, sets[k].tolist())
        else:
            target.index.add(number, values)
    for group in groups:
        smallest = min(documents[k][0] for k in group.members)
        for k in group.members:
            yield documents[k][0], smallest


def searches(size: int, doc_id: int, cells: list[int]) -> list[int]:
    """Numbers of the searches that a document takes part in, one for each pair of cells.

    ``cells`` has the number of cells for each bit length of the set size. Partners
    have the same bit length or the next one, as their sizes differ by a third at most.
    """
    bits = size.bit_length()
    first = sum(cells[:bits])
    own = first + xxhash.xxh3_64_intdigest(str(doc_id)) % cells[bits]
    others = [k for k in range(first, first + cells[bits]) if k != own] or [own]
    if 4 * size >= 3 << bits and bits + 1 < len(cells):
        others += range(first + cells[bits], first + cells[bits] + cells[bits + 1])
    if 4 * ((1 << bits - 1) - 1) >= 3 * size:
        others += range(first - cells[bits - 1], first)
    return [min(own, k) * sum(cells) + max(own, k) for k in others]


def _search_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (block, search, size, doc_id, set) come sorted; search is -1 where a block is searched as a whole."""
    for (_, search), held in groupby(rows, lambda r: r[:2]):
        for doc_id, smallest in block_components([(r[3], np.frombuffer(r[4], np.uint64)) for r in held]):
            yield doc_id, smallest, search >= 0


def _describe(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        tokens = shingles(text or "")
        key = xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
        yield doc_id, len(tokens), key, tokens[:SAMPLE].view(np.int64).tolist()


def _sets(rows: Iterator[tuple]) -> Iterator[tuple]:
    for block, cells, doc_id, text in rows:
        tokens = shingles(text or "")
        for search in searches(len(tokens), doc_id, cells) if cells and len(tokens) else [-1]:
            yield block, search, len(tokens), doc_id, tokens.tobytes()


def least_shared(size: Column) -> Column:
    """How many hashes of its sample a set of this size shares with any partner's sample."""
    beyond = F.greatest(F.floor(size / 0.75) - SAMPLE, F.lit(0))
    return F.when(size <= SAMPLE, F.greatest(F.ceil(size * 0.75) - beyond, F.lit(1))).otherwise(LEAST_SHARED).cast("int")


def candidate_blocks(classes: DataFrame) -> DataFrame:
    """``doc_id, block`` of the documents that could link, from ``doc_id, size, sample``."""
    postings = classes.select("doc_id", "size", F.explode("sample").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    needed = least_shared(F.col("size"))
    first = F.least(F.col("size"), F.lit(SAMPLE)).cast("int") - needed + 1
    of_doc = (postings.join(shared, "token").groupBy("doc_id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("frequency", "token"))).alias("tokens")))
    # Hashes that nobody shares come first in the order of frequency, and use up places.
    alone = F.least(F.col("size"), F.lit(SAMPLE)).cast("int") - F.size("tokens")
    met = staged(of_doc.filter(F.size("tokens") >= needed)
                 .select("doc_id", F.explode(F.slice("tokens", F.lit(1), first - alone)["token"]).alias("token")), "meetings")
    least = met.groupBy("token").agg(F.min("doc_id").alias("b"))
    edges = met.join(least, "token").select(F.col("doc_id").alias("a"), "b")
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))


def block_cells(blocks: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """``block, cells`` of the blocks with more than ``most`` shingles: how many cells each bit length of the set size has."""
    by_bits = (blocks.join(sizes, "doc_id").groupBy("block", F.length(F.bin("size")).alias("bits"))
               .agg(F.sum("size").alias("shingles")))
    counts = F.map_from_entries(F.collect_list(F.struct("bits", F.ceil(F.col("shingles") / most).alias("n"))))
    return (by_bits.groupBy("block").agg(counts.alias("n"), F.max("bits").alias("bits"), F.sum("shingles").alias("shingles"))
            .filter(F.col("shingles") > most)
            .select("block", F.transform(F.sequence(F.lit(0), "bits"), lambda b: F.coalesce(F.col("n")[b], F.lit(0))).alias("cells")))


def linked_documents(docs: DataFrame, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    component_id is the smallest doc_id that can be reached by links, the document's
    own included. A null text, or one without words, has no shingles and no links.
    Rows that share a doc_id count as one document with several texts. Rows with a
    null doc_id take the smallest id of their equals, or null. An empty table gives an
    empty result. Only doc_id and text are read. A task holds about twice
    ``cell_shingles`` at most, or two documents.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = staged(map_rows(texts, _describe, "doc_id long, size long, set_key binary, sample array<long>"), "shingles")
    classes = (described.filter("set_key IS NOT NULL").groupBy("set_key")
               .agg(F.min("doc_id").alias("first_id"), F.min_by("sample", "doc_id").alias("sample"), F.max("size").alias("size"))
               .filter("first_id IS NOT NULL"))
    blocks = candidate_blocks(classes.select(F.col("first_id").alias("doc_id"), "size", "sample"))
    cells = staged(block_cells(blocks, described.filter("size > 0").select("doc_id", "size"), cell_shingles), "cells")
    # The blocks grow with the corpus, so they are never broadcast.
    placed = blocks.join(cells, "block", "left").hint("merge")
    sets = map_rows(texts.join(placed, "doc_id").select("block", "cells", "doc_id", "text"), _sets,
                    "block long, search long, size long, doc_id long, tokens binary")
    links = staged(map_rows(sets.repartition("block", "search").sortWithinPartitions("block", "search", "size", "doc_id"),
                            _search_blocks, "first_id long, component long, in_cells boolean"), "links")
    joined = connected_components(links.filter("in_cells").select(F.col("first_id").alias("a"), F.col("component").alias("b")))
    found = (links.filter("NOT in_cells").select("first_id", "component").union(joined)
             .groupBy("first_id").agg(F.min("component").alias("component")))
    of_class = (classes.select("set_key", "first_id").join(found, "first_id", "left")
                .select("set_key", F.coalesce("component", "first_id").alias("component")))
    return (described.select("doc_id", "size", "set_key").join(of_class, "set_key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
