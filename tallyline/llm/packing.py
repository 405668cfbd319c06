"""Training sequences that never hold two documents and never need padding.

Every document's token ids are cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each binary digit of the rest. Each
piece is a sequence of its own, and sequences of equal length form a bucket, from
which a training run draws its batches.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.token_store import loaded
from tallyline.session import fresh_dir

# Parts of a sequence number, below the length's.
TASK_BITS, PLACE_BITS = 24, 33
# How byte-level vocabularies cut a text into words, for ASCII letters and digits.
ASCII_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """The tokenizer library's ids, as unsigned 32-bit integers.

    With ``ranks``, the same vocabulary in rank form, ASCII texts take a faster way to the same
    ids. Others, and texts that name a special token, always go through the library.
    """

    def __init__(self, tokenizer_json: str, ranks: str | None):
        self.library = loaded(tokenizer_json)
        self.special = [t.content for t in self.library.tokenizer.get_added_tokens_decoder().values()]
        self.ascii = ranks and Encoding("ascii", pat_str=ASCII_WORDS, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())})

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        quick = [bool(self.ascii) and t.isascii() and not any(s in t for s in self.special) for t in texts]
        others = iter(self.library.encode([t for t, is_quick in zip(texts, quick) if not is_quick]))
        for text, is_quick in zip(texts, quick):
            yield (np.array(self.ascii.encode_ordinary(text), "<u4") if is_quick
                   else np.frombuffer(next(others), f"<u{self.library.width}").astype("<u4"))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str, ranks: str | None) -> TextEncoder:
    """One encoder for all tasks that a worker runs."""
    return TextEncoder(tokenizer_json, ranks)


def binary_lengths(tokens: int, longest: int) -> Iterator[int]:
    """Powers of two, none above ``longest``, that add up to ``tokens``, longest first."""
    yield from (longest for _ in range(tokens // longest))
    rest = tokens % longest
    yield from (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048,
                   key: str = "doc_id", ranks_file: str | None = None) -> DataFrame:
    """One row per sequence: ``key, start, length, doc_tokens, sequence_id, offset, ids``.

    ids are unsigned 32-bit little-endian integers in one binary value. start counts the
    document's ids before the piece. sequence_id is made of the length, the writing task and
    the place there, so every bucket is a range of numbers. ``longest`` is a power of two.
    ``ranks_file`` holds the tokenizer's vocabulary as ranks and only saves time.

    A null or empty text gives one sequence with the end id alone. Rows with a null or
    repeated key are packed like any other. Only ``key`` and ``text`` are read. The
    sequences lie in a table with a folder for each length; an empty table gives none.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest length must be a power of two")
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(
        (Path(tokenizer_file).read_text("utf-8"), Path(ranks_file).read_text("ascii") if ranks_file else None))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = text_encoder(*vocabulary.value)
        task = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        placed: Counter[int] = Counter()
        for held in batched(rows, 128):
            for (doc, _), encoded in zip(held, encoder.encode([text or "" for _, text in held])):
                ids = encoded.tobytes() + end
                tokens, start = len(ids) // 4, 0
                for length in binary_lengths(tokens, longest):
                    number = (length.bit_length() << TASK_BITS | task) << PLACE_BITS | placed[length]
                    yield doc, start, tokens, number, 0, length, ids[4 * start:4 * (start + length)]
                    placed[length] += 1
                    start += length

    pieces = map_rows(docs.select(F.col(key).cast("long").alias("k"), "text"), cut,
                      "k long, start long, doc_tokens long, sequence_id long, offset long, length long, ids binary")
    path = fresh_dir(spark, "sequences")
    pieces.write.option("compression", "zstd").partitionBy("length").parquet(path)
    written = spark.read.schema(pieces.schema).parquet(path)
    return written.select(F.col("k").alias(key), "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
