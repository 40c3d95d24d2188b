"""Mixing document sources so that every stretch of the output follows target weights.

Each source is cut into blocks of equally many documents. With weight w, a source's
block k (from 0) is released at time floor(k / w) and due by ceil((k + 1) / w); in each
time slot the released block with the earliest deadline goes next. This keeps every
source within one block of its target at all times, however long the output is.

When a source runs out, the others go on by their weights among themselves, so every
document is used exactly once. Times are therefore kept on a clock that runs faster the
less weight is left: on it, a block's release and deadline never change.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK_DOCS = 32
PLAN_BLOCKS = 1000
GROUP_DOCS = 50_000


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, array]:
    """The time slots of each source's blocks, in their order."""
    order = sorted(blocks, key=lambda s: (s is None, s or ""))
    ends = sorted((blocks[s] / weights[s], weights[s]) for s in order)  # when a source runs out, on the clock
    left = list(accumulate(w for _, w in reversed(ends)))[::-1]
    slots = {s: array("q") for s in order}
    waiting = [(0.0, n) for n in range(len(order))]  # (release, source); its next block
    ready: list[tuple[float, int]] = []  # (deadline, source)
    out, clock, since = 0, 0.0, 0.0  # sources that ran out; the clock and the slot when the last one did
    for slot in range(sum(blocks.values())):
        while out < len(ends) - 1 and since + (ends[out][0] - clock) * left[out] <= slot + 1:
            since += (ends[out][0] - clock) * left[out]
            clock = ends[out][0]
            out += 1
        now = clock + (slot + 1 - since) / left[out]
        while waiting and (waiting[0][0] < now or not ready):
            _, n = heapq.heappop(waiting)
            heapq.heappush(ready, ((len(slots[order[n]]) + 1) / weights[order[n]], n))
        _, n = heapq.heappop(ready)
        own = slots[order[n]]
        own.append(slot)
        if len(own) < blocks[order[n]]:
            heapq.heappush(waiting, (len(own) / weights[order[n]], n))
    return slots


def _numbered(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's number within its source, in a shuffled order that never changes.

    Documents are numbered in groups of bounded size, and each group starts where the
    groups before it end, so a source with a third of all rows is many tasks' work.
    """
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    key = F.xxhash64(F.lit(seed), "doc_id")
    dealt = docs.withColumns({"_key": key, "_group": F.pmod(key, F.lit(groups))})
    own = Window.partitionBy("source", "_group").orderBy("_key", "doc_id")
    sizes = dealt.groupBy("source", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("source").alias("_source"), F.col("_group").alias("_g"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (dealt.withColumn("_at", F.row_number().over(own) - 1)
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")))
            .withColumn("_seq", F.col("_start") + F.col("_at"))
            .drop("_source", "_g", "_start", "_at", "_group", "_key"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_docs: int = BLOCK_DOCS, seed: int = 1) -> DataFrame:
    """All documents with the block and time slot that mixing gives them.

    ``docs`` needs doc_id and source; its columns stay, and ``block`` (within the source),
    ``slot`` and ``place`` (within the slot) are added, in place of columns with these
    names. Reading by slot, then place gives the mixed order. ``weights`` holds a positive target for each source;
    a source that it leaves out takes the smallest target
    in it. Without weights, a source's target is the square root of its number of
    documents, which gives small sources a larger part early on.

    A null source is a source of its own. Rows that repeat an id keep a row each. The
    slots of all blocks pass through the driver, the documents do not.
    """
    counts = {r.source: r.n for r in docs.groupBy("source").agg(F.count("*").alias("n")).collect()}
    least = min(weights.values()) if weights else 1.0
    goal = {s: (weights.get(s, least) if weights else n ** 0.5) for s, n in counts.items()}
    spark = docs.sparkSession
    blocks = {s: -(-n // block_docs) for s, n in counts.items()}
    plan = spark.createDataFrame(
        [(s, at // PLAN_BLOCKS, slots[at:at + PLAN_BLOCKS].tolist())
         for s, slots in schedule(blocks, goal).items() for at in range(0, len(slots), PLAN_BLOCKS)],
        "_source string, _part long, _slots array<long>")
    numbered = _numbered(docs, seed).withColumns(
        {"block": F.expr(f"_seq div {block_docs}"), "place": (F.col("_seq") % block_docs).cast("int")})
    own = F.col("source").eqNullSafe(F.col("_source")) & (F.expr(f"block div {PLAN_BLOCKS}") == F.col("_part"))
    slot = F.expr(f"element_at(_slots, cast(block % {PLAN_BLOCKS} as int) + 1)")
    return numbered.join(F.broadcast(plan), own).withColumn("slot", slot).drop("_seq", *plan.columns)


def mixed_order(docs: DataFrame, block_docs: int = BLOCK_DOCS, position: str = "position", **options) -> DataFrame:
    """The documents stored in mixed order, with all their own columns and the new column ``position``.

    Stored files are not always read in their order; sorting by position restores it.
    Positions are unique and leave gaps where a source's last block is not full.
    """
    whole = docs.select("doc_id", "source", F.struct("*").alias("_document"))
    mixed = mix_sources(whole, block_docs=block_docs, **options)
    return mixed.orderBy("slot", "place").select("_document.*", (F.col("slot") * block_docs + F.col("place")).alias(position))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixing schedule of all documents: source, block, slot and place in it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
