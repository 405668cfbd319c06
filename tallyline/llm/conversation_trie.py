"""The prefix trie of a set of conversations: what they share from their first turn on.

A node is a distinct sequence of first turns. Totals of a node's subtree are gathered
by time-forward processing: nodes come in reverse level order, and each sends its
totals forward to its parent through a priority queue that spills, so memory stays
small for tries of any width and depth.

Few nodes have a large share of all turns below them. These form the top of the trie.
What hangs below the top falls apart into shards, which tasks process on their own.
The totals of the shards' roots then go up through the top in the same way.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.arrow_rows import map_rows
from tallyline.llm.storage import delete_file, open_file, staged, write_new_file
from tallyline.session import fresh_dir

TOP_NODES = 10_000
HELD_MESSAGES = 200_000
SPILL_BLOCK = 1_000
ROOT = bytes(16)
NODE = "node binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
IDS_TOGETHER = 4_096


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``held`` of them in memory.

    What is above that goes to ``folder`` as a sorted file, of which one block is read at a time.
    """

    def __init__(self, folder: str, held: int = HELD_MESSAGES):
        self.folder, self.held = folder, held
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the least item of each file, its number and the rest
        self.written = 0

    def _read(self, name: str) -> Iterator[tuple]:
        with open_file(self.folder, name) as file:
            while (size := int.from_bytes(file.read(8), "little")):
                yield from pickle.loads(file.read(size))
        delete_file(self.folder, name)

    def _spill(self) -> None:
        self.heap.sort()
        blocks = (pickle.dumps(self.heap[i:i + SPILL_BLOCK]) for i in range(0, len(self.heap), SPILL_BLOCK))
        name = write_new_file(self.folder, ".messages", (len(b).to_bytes(8, "little") + b for b in blocks))
        self.heap = []
        self._advance(self._read(name), self.written)
        self.written += 1

    def _advance(self, rest: Iterator[tuple], number: int) -> None:
        for item in islice(rest, 1):
            heapq.heappush(self.runs, (item, number, rest))

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.held:
            self._spill()

    def least(self) -> tuple | None:
        return min([*self.heap[:1], *(item for item, _, _ in self.runs[:1])], default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, number, rest = heapq.heappop(self.runs)
            self._advance(rest, number)
            return item
        return heapq.heappop(self.heap)


def totals_upward(nodes: Iterator[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Finished nodes with their parent's conv_id, from nodes in reverse level order.

    ``nodes``: shard, level (the negative depth), node, parent, is_root, conv_id, n_convs,
    own_saved, then the totals that reached the node from other shards. Yields parent
    (roots only), parent_conv_id (all others), node, conv_id, depth, n_convs and the totals.
    """
    for shard, level, node, parent, is_root, conv, n_convs, own_saved, children, leaves, saved in nodes:
        here = (shard, level, node)
        while (first := queue.least()) is not None and first[:3] == here:
            child = queue.pop()[3:]
            yield None, conv, *child
            children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
        done = node, conv, -level, n_convs, children, leaves or 1, saved + own_saved
        if is_root:
            yield parent, None, *done
        else:
            queue.push((shard, level + 1, parent, *done))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: hex SHA-256 of the ascending conv_ids that end at each node, comma-joined.

    Many copies of one conversation end at one node. Their ids are joined to texts of up
    to a few thousand ids first, so the task that hashes them reads few rows.
    """
    def hashed(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for node, texts in groupby(chunks, key=lambda r: r[0]):
            digest = sha256(next(texts)[1].encode())
            for _, text in texts:
                digest.update(b"," + text.encode())
            yield node, digest.hexdigest()

    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    chunks = (ends.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("chunk")).agg(F.array_join(ids, ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids"))
    return map_rows(chunks, hashed, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      top_nodes: int = TOP_NODES) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as an empty one.
    Turns are ordered by turn, nulls first, and equal ones by their content; repeated rows
    are turns of their own. ``conversations`` (conv_id) adds those without any turn.
    Rows without a conv_id belong to no conversation and are left out. An empty table gives
    an empty result. Other columns are not read.

    Returns conv_id (the smallest that starts so), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (text bytes that need no second reading, in the whole subtree),
    and ends_sha256, a digest of the conversations that end here.

    A conversation's turns pass through one task, in their order and one by one.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "trie-messages")
    content = F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")),
                       F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("content"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(0)))
    rows = staged(rows.filter("conv_id IS NOT NULL"), "trie-turns")

    def prefixes(top: frozenset | None) -> DataFrame:
        """Every conversation's nodes; with ``top``, also the first one below the top."""
        def walk(given: Iterator[tuple]) -> Iterator[tuple]:
            for conv, own in groupby(given, key=lambda r: r[0]):
                parent, node, depth, size, shard = None, ROOT, 0, 0, None
                for _, is_turn, content, turn_bytes in own:
                    if is_turn:
                        if shard is None and top is not None and node not in top:
                            shard = node
                        yield conv, node, parent, depth, size, shard, False
                        parent, node, depth, size = node, blake2b(node + content, digest_size=16).digest(), depth + 1, turn_bytes
                if shard is None and top is not None and node not in top:
                    shard = node
                yield conv, node, parent, depth, size, shard, True

        ordered = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "content")
                   .select("conv_id", "is_turn", "content", "bytes"))
        return map_rows(ordered, walk, "conv_id long, node binary, parent binary, depth long, bytes long, "
                                       "shard binary, is_end boolean")

    # A node in the top has more than this many conversations, so there are at most 2 * top_nodes.
    many = rows.count() // top_nodes
    top = frozenset(bytes(r.node) for r in prefixes(None).groupBy("node").count().filter(F.col("count") > many)
                    .select("node").collect())
    members = staged(prefixes(top), "trie-members")
    own_saved = ((F.col("n_convs") - 1) * F.col("bytes")).alias("own_saved")
    nodes = staged(members.groupBy("shard", "node", "parent", "depth", "bytes")
                   .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
                   .select("shard", (-F.col("depth")).alias("level"), "node", "parent", "conv_id", "n_convs", own_saved), "trie-nodes")

    def upward(given: DataFrame) -> DataFrame:
        ordered = given.sortWithinPartitions("shard", "level", "node").select(
            "shard", "level", "node", "parent", "is_root", "conv_id", "n_convs", "own_saved", "n_children", "n_leaves", "saved_tokens")
        return staged(map_rows(ordered, lambda r: totals_upward(r, SpillingQueue(folder)),
                               f"parent binary, parent_conv_id long, {NODE}"), "trie-totals")

    none = [F.lit(0).cast("long").alias(n) for n in ("n_children", "n_leaves", "saved_tokens")]
    low = upward(nodes.filter("shard IS NOT NULL").repartition("shard")
                 .select("*", F.col("node").eqNullSafe(F.col("shard")).alias("is_root"), *none))
    high = nodes.filter("shard IS NULL")
    arrived = (low.filter("parent IS NOT NULL").groupBy("parent")
               .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
               .withColumnRenamed("parent", "node"))  # one row for each node of the top
    whole = upward(high.drop("shard").join(arrived, "node", "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]).coalesce(1)
                   .select("*", F.lit("").cast("binary").alias("shard"), F.col("parent").isNull().alias("is_root")))
    parents = high.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    named = (low.join(F.broadcast(parents), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
             .drop("above").unionByName(whole))

    ends = end_digests(members.filter("is_end"))
    return named.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
