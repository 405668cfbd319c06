"""A dataset manifest: one hash that stands for all rows, and a proof for each row.

The rows of a group are the leaves of a tree in which every few neighbours become
their common hash, up to the group's one hash. The groups' hashes are the leaves of a
last tree. A row's proof lists the hashes beside its path to the root, so anybody who
holds the root can check a row without the others.

Proofs come from pointer jumping. Every node starts with the siblings on the way to
its parent. Each turn joins the nodes with their ancestors and appends what these
hold, so the distance covered doubles until all nodes have reached the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import staged

PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row's values, each with its length, so no two rows share an encoding."""
    def encoded(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encoded, columns)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all hashes in a proof, from the row's siblings to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def with_proofs(rows: DataFrame, group: str = "lang", key: str = "doc_id", digest: str = "digest",
                arity: int = 8) -> DataFrame:
    """``row`` (all columns of ``rows``), ``subroot``, ``root`` and ``proof`` of every row.

    Leaves ascend by ``key``, nulls first, then by ``digest``, so repeated keys have an
    order too. Null is a group like any other, and groups are ordered with it first.
    ``digest`` must not be null. An empty table gives an empty result.
    """
    # Sorting reads its input twice, so the digests are stored rather than computed again.
    inner, tops = _tree_paths(staged(rows, "manifest-rows"), [group], [key, digest], digest, arity)
    outer, _ = _tree_paths(tops, [], ["tree"], "digest", arity)
    roots = outer.select(F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return inner.join(roots, "tree").select(
        "row", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``row, tree, at, size``: each row's place in its group, without a task that holds a whole group.

    Rows are sorted over all tasks. A row's place is its place in its task's share of
    the group, plus the shares of the tasks before. A tree is named by its first row's
    place, so trees keep the order of their groups.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    line = staged(rows.repartitionByRange(parts, *by).sortWithinPartitions(*by).select(
        F.struct(*[F.col(c) for c in rows.columns]).alias("row"), F.struct(F.lit(0), *group).alias("g"),
        F.monotonically_increasing_id().alias("place")), "manifest-order")
    task = F.shiftright("place", 33)
    whole = Window.partitionBy("g")
    shares = (line.groupBy("g", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("g", "task", "first", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                      F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("before")))
    return line.withColumn("task", task).join(shares, ["g", "task"]).select(
        "row", "tree", (F.col("place") - F.col("first") + F.col("before")).alias("at"), "size")


def _siblings(digests: Column, at: Column, arity: int) -> Column:
    """The hashes on both sides of one child."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, F.lit(arity)), "").alias("right"))


def _tree_paths(rows: DataFrame, group: list[str], order: list[str], digest: str,
                arity: int) -> tuple[DataFrame, DataFrame]:
    """``row, tree, top, proof``: each row with its tree's last hash and the proof up to it.

    Beside them ``tree, digest``: every tree's last hash.
    """
    numbered = _numbered(rows, group, order)
    child = F.struct("at", F.col("row")[digest].alias("digest"), "row")
    hashed = F.sha2(F.array_join("digests", ""), 256)
    runs = F.ceil(F.col("size") / arity)
    # A group's only leaf is its top as it stands.
    bottom = staged(
        numbered.groupBy("tree", "size", F.floor(F.col("at") / arity).alias("run"))
        .agg(F.array_sort(F.collect_list(child)).alias("leaves"))
        .withColumn("digests", F.col("leaves")["digest"])
        .select("tree", "run", runs.alias("runs"), "leaves", (F.col("size") > 1).alias("is_hashed"),
                F.when(F.col("size") > 1, hashed).otherwise(F.col("digests")[0]).alias("digest")), "manifest-leaves")

    levels = [bottom.select("tree", "run", "runs", "digest")]
    links = []
    most = bottom.agg(F.max("runs")).first()[0] or 0
    while most > 1:
        below = levels[-1].filter("runs > 1")
        level = staged(
            below.groupBy("tree", F.ceil(F.col("runs") / arity).alias("runs"), F.floor(F.col("run") / arity).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("run", "digest")))["digest"].alias("digests"))
            .select("tree", "run", "runs", "digests", hashed.alias("digest")), "manifest-level")
        links.append(level.select("tree", F.lit(len(levels) - 1).alias("level"), "run", F.posexplode("digests").alias("i", "_"), "digests")
                     .select("tree", "level", (F.col("run") * arity + F.col("i")).alias("run"),
                             F.lit(len(levels)).alias("up_level"), F.col("run").alias("up_run"),
                             F.array(_siblings(F.col("digests"), F.col("i"), arity)).alias("proof")))
        levels.append(level)
        most = -(-most // arity)
    tops = reduce(DataFrame.unionByName, [
        level.filter("runs = 1").select("tree", F.lit(n).alias("level"), "run", F.lit(None).cast("int").alias("up_level"),
                                        F.lit(None).cast("long").alias("up_run"), F.array().cast(PROOF).alias("proof"),
                                        F.col("digest").alias("top")) for n, level in enumerate(levels)])
    nodes = reduce(DataFrame.unionByName, [link.withColumn("top", F.lit(None).cast("string")) for link in links], tops)

    covered = 1
    while covered < len(levels):
        nodes = staged(nodes, "manifest-paths")
        above = nodes.filter(F.col("level") >= covered).select(
            "tree", F.col("level").alias("up_level"), F.col("run").alias("up_run"), F.col("up_level").alias("next_level"),
            F.col("up_run").alias("next_run"), F.col("proof").alias("more"), F.col("top").alias("found"))
        nodes = nodes.join(above, ["tree", "up_level", "up_run"], "left").select(
            "tree", "level", "run", F.col("next_level").alias("up_level"), F.col("next_run").alias("up_run"),
            F.concat("proof", F.coalesce("more", F.array().cast(PROOF))).alias("proof"), F.coalesce("top", "found").alias("top"))
        covered *= 2

    paths = nodes.filter("level = 0").select("tree", "run", "proof", "top")
    leaf = bottom.join(paths, ["tree", "run"]).select(
        "tree", "top", "proof", "is_hashed", F.col("leaves")["digest"].alias("digests"), F.posexplode("leaves").alias("i", "leaf"))
    own = F.when(F.col("is_hashed"), F.array(_siblings(F.col("digests"), F.col("i"), arity))).otherwise(F.array().cast(PROOF))
    return (leaf.select("leaf.row", "tree", "top", F.concat(own, "proof").alias("proof")),
            tops.select("tree", F.col("top").alias("digest")))
