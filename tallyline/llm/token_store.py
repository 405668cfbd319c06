"""Token ids of a corpus in binary shards, with constant-time access by document key.

A shard file holds the raw ids of neighbouring documents, end to end, followed by
the place where each document starts. Index files map a key to its shard and row:
keys are dealt to index files by hash, and each file holds a minimal perfect hash
with a stored fingerprint for every key, so a look-up costs the same at any size.

Format, all little-endian. Shard: ids (2 or 4 bytes each), then rows + 1 64-bit
starts counted in ids, then three 64-bit numbers: rows, ids, bytes per id.
Index: numpy arrays ``sizes bits fingerprint shard row copies`` in one .npz file.
"""

from __future__ import annotations

import io
import json
import re
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.perfect_hash import PerfectHash, mixed
from tallyline.llm.storage import open_file, staged, write_new_file
from tallyline.session import fresh_dir

KEPT_PIECES = 900_000
LONG_PIECE = 200
SPACE_LETTER = "Ġ"  # what byte-level vocabularies write for a space
KEYS_PER_INDEX = 500_000
FINGERPRINT_SEED = 1_000
RUN = re.compile(r" (?:\s|(?<=\s ))")
CUT = re.compile(r"(?<=\S) (?=\S)")
# Latin letters, then signs: byte-level vocabularies cut such a piece between the two only.
LETTER, SIGN = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-&(-/:-@\[-`{-~"
PLAIN_WORD = re.compile(f"(?m)^[{LETTER}]+[{SIGN}]*$")
PART_OF_WORD = re.compile(f"\\s*[{LETTER}]*[{SIGN}]*\\s*")
SIGNS = re.compile(f"[{SIGN}]+")
# The letter that byte-level vocabularies write for each byte, but a new line stays one.
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = count(0x100)
BYTE_LETTERS = "".join([chr(b if b in PRINTED else next(OTHERS)) for b in range(0x100)]).replace("Ċ", "\n")
FOOTER = np.dtype([("rows", "<i8"), ("ids", "<i8"), ("width", "<i8")])


class PieceEncoder:
    """Ids of texts from the tokenizer library, which sees each repeated piece once.

    Byte-level vocabularies start a new word at a single space between two other
    characters. So a text is cut there, and the library encodes the pieces. Every piece
    has a number, under which arrays hold its ids.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece.startswith(SPACE_LETTER)]] = True
        self.words = self._word_tokenizer(tokenizer_json)
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.pieces = 0
        self.ids = np.empty(0, f"<u{self.width}")
        self.ends = np.zeros(1, np.int64)  # where each piece's ids end, after a 0

    def _word_tokenizer(self, tokenizer_json: str) -> Tokenizer | None:
        """The same vocabulary and merges for words that are already cut and written in byte letters.

        Only for tokenizers that cut texts in the usual byte-level way, without special tokens
        that a plain word could hold.
        """
        settings = json.loads(tokenizer_json)
        cutting = settings.get("pre_tokenizer") or {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if (settings.get("normalizer") or cutting.get("type") != "ByteLevel" or cutting.get("add_prefix_space")
                or not cutting.get("use_regex", True) or any(PART_OF_WORD.fullmatch(t) for t in special)):
            return None
        words = Tokenizer.from_str(tokenizer_json)
        words.no_truncation()
        words.no_padding()
        words.pre_tokenizer = WhitespaceSplit()
        return words

    def _pack(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        encoded = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.ids.dtype).tobytes() for e in encoded]

    def _split(self, packed: bytes, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces that were encoded as one text, by the ids that start with a space; nothing if these don't fit."""
        starts = (np.flatnonzero(self.spaced[np.frombuffer(packed, self.ids.dtype)]) * self.width).tolist()
        return {p: packed[a:b] for p, a, b in zip(pieces, starts, [*starts[1:], len(packed)])} if len(starts) == len(pieces) else {}

    def _encode_new(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces not met before, each with the space in front of it."""
        out: dict[str, bytes] = {}
        if self.words:
            plain = list(dict.fromkeys(PLAIN_WORD.findall("\n".join(pieces))))
            lines = SIGNS.sub(r"\n\g<0>", "".join([f"\n {p}" for p in plain])).encode()
            out |= self._split(*self._pack([charmap_decode(lines, "strict", BYTE_LETTERS)[0]], self.words), plain)
        others = [p for p in pieces if p not in out and p and " " not in p]
        out |= self._split(*self._pack(["".join([f" {p}" for p in others])]), others)
        rest = [p for p in pieces if p not in out]
        out |= zip(rest, self._pack([f" {p}" for p in rest]))
        return [*map(out.__getitem__, pieces)]

    def _keep(self, packed: list[bytes]) -> None:
        """Store the ids of the pieces with the next numbers."""
        first, last = self.pieces, self.pieces + len(packed)
        ends = self.ends[first] + np.cumsum([len(p) for p in packed], dtype=np.int64) // self.width
        if last >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.empty(last, np.int64)])
        self.ends[first + 1:last + 1] = ends
        if self.ends[last] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(self.ends[last], self.ids.dtype)])
        self.ids[self.ends[first]:self.ends[last]] = np.frombuffer(b"".join(packed), self.ids.dtype)
        self.pieces = last

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        # Runs of white space need the careful cut.
        cut = [CUT.split(text) if RUN.search(text) else text.split(" ") for text in texts]
        numbered = [np.fromiter(map(self.numbers.__getitem__, islice(pieces, 1, None)), np.int64, len(pieces) - 1) for pieces in cut]
        known = self.pieces
        new = [*islice(reversed(self.numbers), len(self.numbers) - known)][::-1]
        packed = self._encode_new(new)
        self._keep(packed)
        out = []
        for first, pieces in zip(self._pack([pieces[0] for pieces in cut]), numbered):
            starts = self.ends[pieces]
            sizes = self.ends[pieces + 1] - starts
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            out.append(first + self.ids[at + np.arange(len(at))].tobytes())
        if known > KEPT_PIECES or max(map(len, new), default=0) > LONG_PIECE:
            kept = [k for k, piece in enumerate(new) if known <= KEPT_PIECES and len(piece) <= LONG_PIECE]
            for piece in new:
                del self.numbers[piece]
            self.pieces = known
            for k in kept:
                self.numbers[new[k]]
            self._keep([packed[k] for k in kept])
        return out


@lru_cache(maxsize=2)
def loaded(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a worker runs."""
    return PieceEncoder(tokenizer_json)


@dataclass(frozen=True)
class TokenStore:
    """A written corpus: ``shards`` (shard, file, rows, ids, first_id) and ``indexes`` (bucket, file)."""

    folder: str
    shards: DataFrame
    indexes: DataFrame
    buckets: int


def write_token_store(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id") -> TokenStore:
    """Encode every text and write it in ascending key order, with ``end_id`` after each.

    A null or empty text holds the end id alone. Null keys come first. Rows that
    share a key lie side by side, in any order, and the key leads to all of them.
    An empty table gives a store without shards. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "token-store")
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows, None)
        if first is None:
            return
        encoder = loaded(vocabulary.value)
        end = end_id.to_bytes(encoder.width, "little")
        keys: list[int] = []
        starts = [0]

        def payload() -> Iterator[bytes]:
            for held in batched(chain([first], rows), 128):
                ids_of = encoder.encode([text or "" for _, _, text in held])
                for (key_hash, _, _), ids in zip(held, ids_of):
                    keys.append(key_hash)
                    starts.append(starts[-1] + len(ids) // encoder.width + 1)
                    yield ids + end
            yield np.array(starts, "<i8").tobytes()
            yield np.array([(len(keys), starts[-1], encoder.width)], FOOTER).tobytes()

        part = first[1]
        name = write_new_file(folder, ".ids", payload())
        yield part, name, len(keys), starts[-1], None, None, None
        # Rows of one key are neighbours: the first one's row and their count stand for all.
        hashes = np.array(keys, np.int64)
        at = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        for row, copies in zip(at.tolist(), np.diff(np.append(at, len(hashes))).tolist()):
            yield part, None, None, None, keys[row], row, copies

    ordered = (docs.select(F.col(key).cast("long").alias("k"), "text").repartitionByRange(parts, "k").sortWithinPartitions("k")
               .select(F.xxhash64("k"), F.spark_partition_id().cast("long"), "text"))
    written = staged(map_rows(ordered, write_shard, "shard long, file string, rows long, ids long, "
                                                    "key_hash long, row long, copies long"), "token-entries")
    shards = written.filter("file IS NOT NULL").select(
        "shard", "file", "rows", "ids",
        F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("first_id"))
    entries = written.filter("key_hash IS NOT NULL").select("key_hash", "shard", "row", "copies")
    buckets = max(parts, entries.count() // KEYS_PER_INDEX)
    return TokenStore(folder, shards, _write_indexes(entries, folder, buckets), buckets)


def bucket_of(buckets: int):
    return F.pmod(F.col("key_hash"), F.lit(buckets)).cast("int")


def _write_indexes(entries: DataFrame, folder: str, buckets: int) -> DataFrame:
    def write_index(rows: Iterator[tuple]) -> Iterator[tuple]:
        got = list(rows)
        if got:
            bucket, keys, shard, row, copies = (np.array(c, np.int64) for c in zip(*got))
            table = PerfectHash.of(keys)
            slot = table.numbers(keys)
            columns = {n: np.empty(len(keys), np.int64) for n in ("shard", "row", "copies")}
            for name, values in zip(columns, (shard, row, copies)):
                columns[name][slot] = values
            fingerprint = np.empty(len(keys), np.uint32)
            fingerprint[slot] = mixed(keys, FINGERPRINT_SEED).astype(np.uint32)
            out = io.BytesIO()
            np.savez(out, sizes=table.sizes, bits=table.bits, fingerprint=fingerprint, **columns)
            yield int(bucket[0]), write_new_file(folder, ".npz", [out.getbuffer()])

    dealt = (entries.withColumn("bucket", bucket_of(buckets)).repartitionById(buckets, F.col("bucket"))
             .select("bucket", "key_hash", "shard", "row", "copies"))
    return staged(map_rows(dealt, write_index, "bucket long, file string"), "token-indexes")


def locate(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, shard, row, copies`` of each given key that the store holds, by its index alone.

    A key that was never stored is reported with a chance of one in four billion.
    """
    folder = store.folder
    index_file = {r.bucket: r.file for r in store.indexes.collect()}  # one short row for each index file

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[int, tuple] = {}
        for batch in batches:
            bucket, keys = (batch.column(i).to_numpy() for i in (0, 1))
            for b in np.unique(bucket).tolist():
                if b not in index_file:
                    continue
                if b not in opened:
                    with open_file(folder, index_file[b]) as f:
                        data = np.load(io.BytesIO(f.read()))
                        opened = {b: (PerfectHash(data["sizes"], data["bits"]), {n: data[n] for n in data.files})}
                table, stored = opened[b]
                asked = np.flatnonzero(bucket == b)
                slot = table.numbers(keys[asked])
                held = (slot >= 0) & (stored["fingerprint"][slot] == mixed(keys[asked], FINGERPRINT_SEED).astype(np.uint32))
                at = asked[held]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).take(pa.array(at)), *[pa.array(stored[n][slot[held]]) for n in ("shard", "row", "copies")]],
                    names=["k", "shard", "row", "copies"])

    asked = (keys.select(F.col(key).cast("long").alias("k")).distinct().withColumn("key_hash", F.xxhash64("k"))
             .withColumn("bucket", bucket_of(store.buckets)).repartitionById(store.buckets, F.col("bucket"))
             .select("bucket", "key_hash", "k"))
    return asked.mapInArrow(look_up, "k long, shard long, row long, copies long").withColumnRenamed("k", key)


def read_documents(store: TokenStore, located: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, start, ids``: every located document's ids as stored.

    start counts the ids of all documents before it; ids are unsigned 32-bit
    little-endian integers in one binary value.
    """
    folder = store.folder

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, file, starts, width = None, None, None, 0
        for name, first_id, row, copies, doc in rows:
            if name != current:
                if file is not None:
                    file.close()
                current, file = name, open_file(folder, name)
                size = file.size()
                file.seek(size - FOOTER.itemsize)
                end = np.frombuffer(file.read(), FOOTER)[0]
                width = int(end["width"])
                file.seek(int(end["ids"]) * width)
                starts = np.frombuffer(file.read(8 * (int(end["rows"]) + 1)), "<i8")
            for r in range(row, row + copies):
                a, b = int(starts[r]), int(starts[r + 1])
                file.seek(a * width)
                ids = np.frombuffer(file.read((b - a) * width), f"<u{width}")
                yield doc, first_id + a, ids.astype("<u4").tobytes()
        if file is not None:
            file.close()

    placed = (located.join(store.shards.select("shard", "file", "first_id"), "shard")
              .select("file", "first_id", "row", "copies", key)
              .repartitionByRange("file", "row").sortWithinPartitions("file", "row"))
    return map_rows(placed, read, "k long, start long, ids binary").withColumnRenamed("k", key)

