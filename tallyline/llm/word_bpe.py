"""Byte-pair encoding of documents with a word-end vocabulary, and decoding.

Texts are normalised (NFC, lower case), cut into words, and each word is merged
on a contiguous array: the parts between its boundaries, held by id, and the rank
of every adjacent pair. The lowest rank is searched again and again, its boundary is
deleted, and the ranks beside it are refreshed. Words repeat, so each task keeps
the ids of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallyline.llm.arrow_rows import ROWS_AT_ONCE

NO_PAIR = 1 << 60
LONG_WORD = 200
KEPT_WORDS = 900_000
KEPT_CHUNKS = 150_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder built from the JSON text of a tokenizer file with word-end pieces."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        word_end: str = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # A pair of parts is one integer, the left id above the right one.
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.byte_ids = [ids[c] for c in byte_letters()]
        self.last_byte_ids = [ids[c + word_end] for c in byte_letters()]
        self.pieces = {i: piece for piece, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces.update({i: text for text, i in self.special.items()})
        self.special_cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.word_ids: dict[str, bytes] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """The parts left when no adjacent pair of parts has a rank."""
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        rank_of = self.ranks.get
        ranks = [rank_of(a << 32 | b, NO_PAIR) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_PAIR:
            k = ranks.index(lowest)
            parts[k] = self.merged[lowest]
            del parts[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank_of(parts[k - 1] << 32 | parts[k], NO_PAIR)
            if k < len(ranks):
                ranks[k] = rank_of(parts[k] << 32 | parts[k + 1], NO_PAIR)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a word too long to scan: a heap of pairs over linked parts."""
        gone, size = -1, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, k) for k in range(size - 1)
                if (r := self.ranks.get(parts[k] << 32 | parts[k + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            n = after[k]
            if parts[k] == gone or n >= size or self.ranks.get(parts[k] << 32 | parts[n]) != rank:
                continue
            parts[k], parts[n] = self.merged[rank], gone
            after[k] = after[n]
            if after[k] < size:
                before[after[k]] = k
            for left, right in ((before[k], k), (k, after[k])):
                if left >= 0 and right < size:
                    if (r := self.ranks.get(parts[left] << 32 | parts[right])) is not None:
                        heapq.heappush(heap, (r, left))
        return [p for p in parts if p != gone]

    def encode_word(self, word: str) -> bytes:
        """The word's ids as little-endian 32-bit integers."""
        data = word.encode()
        parts = [self.byte_ids[b] for b in data]
        parts[-1] = self.last_byte_ids[data[-1]]
        return np.array(self.merge(parts), "<i4").tobytes()

    def _segment(self, text: str) -> bytes:
        out: list[bytes] = []
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # also at a word's end
        text = text.lower()
        for word in self.words.findall(text):
            ids = self.word_ids.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(self.word_ids) < KEPT_WORDS and len(word) < LONG_WORD:
                    self.word_ids[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of any text, as 32-bit integers; special strings in it become their own ids."""
        if self.special_cut is None or not self.special_cut.search(text):
            return self._segment(text)
        return b"".join([self.special[part].to_bytes(4, "little") if part in self.special else self._segment(part)
                         for part in self.special_cut.split(text)])

    def decode(self, ids) -> str:
        """The pieces' strings joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join([self.pieces[i] for i in ids])

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and their decoded text.

        No word spans a space, so the text is taken in pieces between spaces.
        """
        found: list[tuple[bytes, str]] = []
        known = self.chunks
        for chunk in text.split(" "):
            if (entry := known.get(chunk)) is None:
                ids = self.encode(chunk)
                entry = (ids, self.decode(np.frombuffer(ids, "<i4").tolist()))
                if len(known) < KEPT_CHUNKS and len(chunk) < LONG_WORD:
                    known[chunk] = entry
            found.append(entry)
        return b"".join([e[0] for e in found]), " ".join([e[1] for e in found if e[1]])


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> WordBpe:
    """One encoder for all tasks that a worker runs."""
    return WordBpe(tokenizer_json)


def encode_rows(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """``row, token_ids array<int>, decoded string`` from ``row, text``; row is a column of any type that is handed through."""
    vocabulary = rows.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    schema = StructType([rows.schema["row"], StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                done = [bpe.encode_and_decode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in done], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join([ids for ids, _ in done]), "<i4"), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), values),
                     pa.array([text for _, text in done], pa.string())], names=["row", "token_ids", "decoded"])

    return rows.select("row", "text").mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Columns ``doc_id long, token_ids array<int>, decoded string`` of every text.

    A null or empty text has no ids and an empty decoded text. Rows with a null or
    repeated doc_id are encoded like any other; an empty table gives an empty one.
    Only doc_id and text are read, whatever other columns there are.
    """
    done = encode_rows(docs.select(F.col("doc_id").cast("long").alias("row"), "text"), tokenizer_file)
    return done.withColumnRenamed("row", "doc_id")
