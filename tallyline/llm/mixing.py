"""Mixing of sources to target weights, along a curriculum that changes over time.

Every source has a target number of words and a weight schedule over the training
time from 0 to 1. The schedule's integral is the number of words that the source
has given by then. Inverting it gives the time at which each word is needed, and
so each document's training position. A range sort by position puts the uses of
all documents in order, which is the mix, and gives each use its place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 1_000
WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
TILT = 0.8
DOCUMENT = ("row", "doc_id", "source", "size", "source_size", "target")
LINE_BITS = 33  # of the numbers that Spark gives to lines, below the partition's


def n_words(text: Column) -> Column:
    """Runs of other characters than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, weight, target`` from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn. Together they
    get ``share`` times all words, by weight; a target stops at ``most`` times its
    source's size, and the excess goes to the others by weight.

    With limits L and weights w, the targets are min(L, level * w) for one level.
    Sources reach their limit in the order of L / w, which running sums resolve.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
              .withColumn("limit", most * F.col("source_size"))
              .withColumn("ratio", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("turn", F.row_number().over(by_ratio)).withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
    # The first source whose limit is above the level stays open, and so do all after it.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("turn", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", "weight",
                         F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def needed_at(given: Column, tilt: Column) -> Column:
    """The time at which a share ``given`` of a source's words has been used.

    The schedule is 1 + tilt * (2t - 1), whose integral is (1 - tilt) t + tilt t^2.
    """
    b = 1 - tilt
    return F.coalesce(F.try_divide(2 * given, b + F.sqrt(b * b + 4 * tilt * given)), F.lit(0.0))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE,
                    most: float = MOST_REPEATS, tilt: float = TILT, leans: dict[str | None, float] | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, position, positions, places``.

    The documents of a source queue in an order that their ids' hashes fix, and the
    queue is passed until its target is reached, so only the document at the end is
    cut. taken counts the words used in all passes; positions holds the times from
    0 to 1 at which the document is used, position the first of them (null if none).
    places numbers these uses, from 0, in the order in which the training meets all documents.
    ``leans`` says for a source how its weight changes over the training, from -1 (falling to
    nothing) over 0 (even) to 1 (growing from nothing). Other sources lean by ``tilt`` to the
    start or the end, as their name's hash says.

    Documents without words take part with nothing. Rows with a null doc_id or the
    same one are separate documents; null is a source of its own. An empty table
    gives an empty result. Other columns are not read.
    """
    sized = docs.select(F.col("doc_id").cast("long"), "source", n_words(F.col("text")).alias("size"),
                        F.xxhash64("doc_id").alias("turn"), F.monotonically_increasing_id().alias("row"))
    return place_documents(sized, weights, share, most, tilt, leans or {})


def curriculum(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix uses them, range-sorted by training position.

    Written files are not read back in their order, so each row also has its ``position``
    from 0 to 1, in place of any column of that name.
    A document used twice comes twice. Only a source's last document may be cut; it
    is kept whole here. Documents that the mix does not use are left out. Rows that
    share a doc_id, or have none, are used alike: as the most used of them.
    """
    uses = (mix.groupBy("doc_id").agg(F.max_by("positions", F.size("positions")).alias("positions"))
            .select(F.col("doc_id").alias("used_id"), F.explode("positions").alias("position")))
    rows = docs.select(F.col("doc_id").cast("long").alias("row_id"), F.struct("*").alias("row"))
    return (rows.join(uses, F.col("row_id").eqNullSafe(F.col("used_id"))).select("row", "position")
            .repartitionByRange("position").sortWithinPartitions("position")
            .select(F.col("row").withField("position", F.col("position")).alias("row")).select("row.*"))


def place_documents(sized: DataFrame, weights, share, most, tilt, leans) -> DataFrame:
    sized = staged(sized, "document-sizes")
    # A source may hold most rows: its queue is summed in buckets of the hash order.
    buckets = sized.count() // ROWS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.floor((F.col("turn") / 2.0**64 + 0.5) * buckets).cast("long"))
    in_bucket = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    queue = Window.partitionBy("source").orderBy("bucket")
    starts = in_bucket.select("source", "bucket", (F.sum("bucket_size").over(queue) - F.col("bucket_size")).alias("start"))
    targets = source_targets(in_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                             weights, share, most)
    facts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = queued.join(facts, queued["source"].eqNullSafe(facts["source"]) & (queued["bucket"] == facts["bucket"])
                         ).drop(facts["source"], facts["bucket"])
    goal = F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    starts_at = F.transform(passes, lambda k: k * F.col("source_size") + F.col("start") + F.col("before"))
    used = F.filter(F.col("starts_at"), lambda at: (at < F.col("goal")) & (F.col("size") > 0))
    lean = F.when(F.pmod(F.xxhash64("source"), F.lit(2)) == 0, F.lit(tilt)).otherwise(F.lit(-tilt))
    for source, asked in leans.items():
        lean = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(asked))).otherwise(lean)
    uses = (placed.withColumn("goal", goal).withColumn("starts_at", starts_at).withColumn("at", F.explode_outer(used))
            .select(*DOCUMENT, "at", F.when(F.col("at").isNotNull(), F.least("size", F.col("goal") - F.col("at"))).alias("words"),
                    needed_at(F.col("at") / F.col("goal"), lean).alias("position")))
    one_use = F.when(F.col("at").isNotNull(), F.struct("place", "position"))
    return (in_training_order(uses).groupBy(*DOCUMENT)
            .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"), F.array_sort(F.collect_list(one_use)).alias("uses"))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.try_element_at("uses", F.lit(1))["position"].alias("position"),
                    F.col("uses")["position"].alias("positions"), F.col("uses")["place"].alias("places")))


def in_training_order(uses: DataFrame) -> DataFrame:
    """Range-sort the uses by training position and number them in that order as ``place``.

    At equal positions the source decides, then the place in its queue. Rows of unused
    documents, without ``at``, come last.
    """
    order = [F.col("at").isNull(), "position", "source", "at", "row"]
    lines = staged(uses.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("line", F.monotonically_increasing_id()), "training-order")
    # A line's number is its partition's, then its own within the partition.
    lines = (lines.withColumn("part", F.shiftright("line", LINE_BITS))
             .withColumn("line", F.col("line").bitwiseAND(F.lit((1 << LINE_BITS) - 1))))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("part").agg(F.count("*").alias("lines"))
             .select("part", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before")))
    return lines.join(parts, "part").withColumn("place", F.col("before") + F.col("line"))
