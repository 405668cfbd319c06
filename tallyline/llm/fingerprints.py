"""Fingerprints of texts by context-triggered piecewise hashing.

A hash rolls over the last eight bytes. Where it hits the block size's pattern, a
chunk ends, so a boundary depends on nearby bytes alone and an edit changes only
the chunks around it. A fingerprint holds the block size and two signatures, of
the chunks at that size and at twice that size. Two fingerprints compare by edit
distance between signatures of one block size.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.storage import staged

MOST_CHUNKS = 64
LEAST_BLOCK = 4
DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
PAIRS = [a + b for a in DIGITS for b in DIGITS]
ROLL = 0x9E3779B1
MIX = 0x85EBCA6B


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the eight bytes that end at each position (fewer at the start)."""
    h, factor = data.astype(np.uint32), ROLL
    for width in (1, 2, 4):
        wide = h.copy()
        wide[width:] += h[:-width] * np.uint32(factor)
        h, factor = wide, factor * factor & 0xFFFFFFFF
    h *= np.uint32(MIX)
    return h ^ (h >> np.uint32(15))


def signature(data: bytes, ends: list[int]) -> str:
    """Two characters for each chunk, from a checksum of its bytes."""
    starts = [0, *ends]
    ends = [*ends, len(data)]
    return "".join([PAIRS[zlib.crc32(data[a:b]) & 4095] for a, b in zip(starts, ends) if b > a])


def fingerprint(text: str) -> str:
    """``block:signature:signature at twice the block``; an empty text gives ``4::``.

    The block size is the smallest power of two that gives at most 64 boundaries,
    so a signature covers the whole text however long it is.
    """
    data = text.encode()
    if not data:
        return f"{LEAST_BLOCK}::"
    h = rolling_hash(np.frombuffer(data, np.uint8))
    block = LEAST_BLOCK
    while block * MOST_CHUNKS * 4 < len(data):
        block *= 2
    at = np.flatnonzero((h & np.uint32(block - 1)) == block - 1)
    if block > LEAST_BLOCK and len(at) <= MOST_CHUNKS:  # few boundaries, as in a text that repeats itself
        block = LEAST_BLOCK
        at = np.flatnonzero((h & np.uint32(block - 1)) == block - 1)
    while len(at) > MOST_CHUNKS:
        block *= 2
        at = at[(h[at] & np.uint32(block - 1)) == block - 1]
    double = at[(h[at] & np.uint32(2 * block - 1)) == 2 * block - 1]
    return f"{block}:{signature(data, (at + 1).tolist())}:{signature(data, (double + 1).tolist())}"


def signature_likeness(a: str, b: str) -> float:
    """1 less the share of chunks that insertions and deletions must change."""
    x = [a[i:i + 2] for i in range(0, len(a), 2)]
    y = [b[i:i + 2] for i in range(0, len(b), 2)]
    if not x or not y:
        return float(x == y)
    where: dict[str, int] = {}
    for i, chunk in enumerate(x):
        where[chunk] = where.get(chunk, 0) | 1 << i
    # The longest common subsequence, one bit for each chunk of x.
    full = (1 << len(x)) - 1
    row = full
    for chunk in y:
        if hit := row & where.get(chunk, 0):
            row = (row + hit | row - hit) & full
    common = len(x) - row.bit_count()
    return 2 * common / (len(x) + len(y))


def likeness(a: str, b: str) -> float:
    """0 to 1; fingerprints whose block sizes differ by more than a factor of two give 0."""
    if a == b:
        return 1.0
    (size_a, a1, a2), (size_b, b1, b2) = a.split(":"), b.split(":")
    size_a, size_b = int(size_a), int(size_b)
    if size_a == size_b:
        return max(signature_likeness(a1, b1), signature_likeness(a2, b2))
    if size_a == 2 * size_b:
        return signature_likeness(a1, b2)
    if size_b == 2 * size_a:
        return signature_likeness(a2, b1)
    return 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited form of it, and how alike they are.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. The edited text takes its last half from the next document in
    ascending doc_id order; the first document follows the last. near_edited and
    near_next compare a text with its edited form and with the next document.

    A null text counts as an empty one. Null ids come first; rows with one doc_id
    follow each other in the order of their texts. A single row is followed by
    itself, and an empty table gives an empty result. Other columns are not read.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id", "text").select(F.spark_partition_id().cast("long"), "doc_id", "text"))
    done = staged(map_rows(ordered, _compare_neighbours,
                           "part long, place int, doc_id long, n_chars long, text string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double"), "fingerprints")
    # The last row of each task is followed by the first row of the next task.
    heads, tails = done.filter("place = 0"), done.filter("place = 2")
    parts_in_order = heads.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")),
                                                     F.first("part").over(Window.orderBy("part"))).alias("next_part"))
    pairs = (tails.join(parts_in_order, "part")
             .join(heads.select(F.col("part").alias("next_part"), F.col("text").alias("next_text")), "next_part")
             .select("doc_id", "text", "next_text"))
    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
              "near_edited double, near_next double"
    inner = done.filter("place = 1").withColumnRenamed("text", "edited_sha256").drop("part", "place")
    return inner.unionByName(map_rows(pairs, _compare_pairs, columns))


def _compare_neighbours(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Finished rows (place 1), and the first (0) and last (2) text of the task."""
    before = None
    for part, doc_id, text in rows:
        text = text or ""
        mark = fingerprint(text)
        if before is None:
            yield part, 0, doc_id, None, text, None, None, None, None
        else:
            yield (part, 1, *_result(*before, text, mark))
        before = doc_id, text, mark
    if before is not None:
        yield part, 2, before[0], None, before[1], None, None, None, None


def _compare_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, following in rows:
        yield _result(doc_id, text, fingerprint(text), following, fingerprint(following))


def _result(doc_id, text: str, mark: str, following: str, next_mark: str) -> tuple:
    other = edited(text, following)
    other_mark = fingerprint(other)
    return (doc_id, len(text), hashlib.sha256(other.encode()).hexdigest(), mark, other_mark, likeness(mark, other_mark), likeness(mark, next_mark))
