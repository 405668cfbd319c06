"""Exact deduplication of texts with Patricia tries.

Texts count as equal when they are the same after deleting white space. Each task
first merges the copies it meets in a trie of its own, so a text with very many
copies sends one row from each task. The distinct texts are then dealt out by
length and content hash, and tries over the full byte strings settle who owns each
text. A trie that outgrows its memory hands its subtrees on as partial results,
which the second step merges like any others.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.storage import staged

WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 64 << 20


class Node:
    """label: the bytes on the edge to this node; entry: what is known of the text that ends here."""

    __slots__ = ("label", "children", "entry")

    def __init__(self, label: bytes, entry=None):
        self.label, self.children, self.entry = label, {}, entry


def shared_length(a: bytes, b: bytes, start: int) -> int:
    """How many bytes of ``a`` equal ``b`` from ``start`` on."""
    low, high = 0, min(len(a), len(b) - start)
    if a[:high] == b[start:start + high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[start + low:start + middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """Byte strings with an entry each; runs without a branch are one edge."""

    def __init__(self):
        self.root = Node(b"")
        self.bytes = 0

    def at(self, key: bytes) -> Node:
        """The node where ``key`` ends, made if it is new (its entry is None then)."""
        node, done = self.root, 0
        while done < len(key):
            child = node.children.get(key[done])
            if child is None:
                child = node.children[key[done]] = Node(key[done:])
                self.bytes += len(key) - done + 250
                return child
            same = shared_length(child.label, key, done)
            if same < len(child.label):
                upper = node.children[key[done]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                self.bytes += 250
                child = upper
            node, done = child, done + same
        return node

    def take(self, node: Node | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, object]]:
        """Every string under a node with its entry; the subtree is let go on the way."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.label
            if node.entry is not None:
                yield text, node.entry
                node.entry = None
            stack += [(child, text) for child in node.children.values()]
            node.children = {}

    def spill(self) -> Iterator[tuple[bytes, object]]:
        """Hand out whole subtrees of the root until the trie is empty again."""
        for first in list(self.root.children):
            yield from self.take(self.root.children.pop(first))
        if self.root.entry is not None:
            yield b"", self.root.entry
            self.root.entry = None
        self.bytes = 0


def better(a: tuple, b: tuple) -> tuple:
    """Of two (characters, doc_id): the longer original text, then the smaller id; null ids last."""
    order = lambda x: (-x[0], x[1] is None, x[1] or 0)
    return min(a, b, key=order)


def merge_within_task(rows: Iterator[tuple]) -> Iterator[tuple]:
    """A row for each document with its local group, and one for each local group with its text."""
    trie = PatriciaTrie()
    groups = 0
    for part, doc_id, text in rows:
        text = text or ""
        data = text.encode().translate(None, WHITE_SPACE)
        node = trie.at(data)
        own = (len(text), doc_id)
        if node.entry is None:
            digest = hashlib.sha256(data).hexdigest()
            node.entry = [(part << 33) + groups, 1, own, digest]
            groups += 1
        else:
            node.entry[1] += 1
            node.entry[2] = better(node.entry[2], own)
        yield node.entry[0], doc_id, node.entry[3], None, None, None, None, None, None
        if trie.bytes > TRIE_BYTES:
            yield from map(group_row, trie.spill())
    yield from map(group_row, trie.spill())


def group_row(found: tuple) -> tuple:
    data, (group, size, (chars, keep), digest) = found
    return group, keep, digest, data, len(data), zlib.crc32(data), size, chars, keep


def owners(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows come sorted by length and hash; each such key is settled in one trie and let go."""
    trie, key = PatriciaTrie(), None

    def settled() -> Iterator[tuple]:
        for _, (members, size, (_, keep)) in trie.spill():
            for group in members:
                yield group, keep, size

    for length, code, data, group, size, chars, keep in rows:
        if (length, code) != key:
            yield from settled()
            key = (length, code)
        node = trie.at(data)
        if node.entry is None:
            node.entry = [[group], size, (chars, keep)]
        else:
            node.entry[0].append(group)
            node.entry[1] += size
            node.entry[2] = better(node.entry[2], (chars, keep))
    yield from settled()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, text_sha256`` for every row of ``docs``.

    keep_id is the doc_id of the group's row with the most characters, then the
    smallest id. A null text counts as an empty one, and all texts without any
    other character than white space form one group. Repeated rows are copies like
    any others; a null doc_id is kept only where the group has no other. An empty
    table gives an empty result. Only doc_id and text are read.
    """
    local = staged(map_rows(
        docs.select(F.spark_partition_id().cast("long"), F.col("doc_id").cast("long"), "text"), merge_within_task,
        "group long, doc_id long, text_sha256 string, data binary, length long, code long, size long, "
        "chars long, keep_id long"), "exact-groups")
    found = (local.filter("data IS NOT NULL").select("length", "code", "data", "group", "size", "chars", "keep_id")
             .repartition("length", "code").sortWithinPartitions("length", "code"))
    settled = map_rows(found, owners, "group long, keep_id long, group_size long")
    members = local.filter("data IS NULL").select("group", "doc_id", "text_sha256")
    return members.join(settled, "group").select("doc_id", "keep_id", "group_size", "text_sha256")
