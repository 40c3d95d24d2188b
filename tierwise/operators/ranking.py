"""Exact global ordinal rank without a single-partition window.

A window with no partition key sorts every row in one task. Instead the rows
are range-partitioned on the full sort key by Spark's range exchange (bounds
from a bounded sample, found per row by binary search in the JVM), sorted
within each range, and stored with their range and position in it. Each row's
rank is then the number of rows in earlier ranges plus its position: one
shuffle and one sort, and the stored positions keep every later action
consistent.

The key ends with the row's id in the stored input, so every key is unique:
a very common price, or many identical copies of one row, still spread over
as many ranges as their number needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.storage import cut_lineage

# monotonically_increasing_id keeps the partition index above this bit.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One column of an ordering: name, direction, and where NULLs go."""

    name: str
    ascending: bool = True
    nulls_first: bool = True

    def order(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def exact_rank(df: DataFrame, keys: Sequence[SortKey], rank_col: str = "rank",
               rows_per_range: int = 2_000_000, total: int | None = None,
               max_ranges: int = 16384) -> tuple[DataFrame, int]:
    """Add ``rank_col`` = 1..n, the ordinal position of each row under ``keys``.

    Rows equal in every key get distinct, interchangeable ranks. ``df`` should
    be stored (see ``storage.cut_lineage``) so its row ids are the same on
    every read. Returns the ranked frame, itself stored, and n.

    Ranges hold about ``rows_per_range`` rows each (one external sort per
    task); past ``max_ranges`` they grow instead, which bounds the range
    exchange's sample and the per-range offsets broadcast to every task.
    """
    n = df.count() if total is None else total
    ranges = min(max_ranges, max(1, math.ceil(n / rows_per_range)))
    order = [k.order() for k in keys] + [F.col("_tie").asc()]
    sorted_ranges = (df.withColumn("_tie", F.monotonically_increasing_id())
                     .repartitionByRange(ranges, *order)
                     .sortWithinPartitions(*order))
    placed = (sorted_ranges.withColumn("_range", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .drop("_tie"))
    stored = cut_lineage(placed, "ranked")
    counts = dict(stored.groupBy("_range").count().collect())
    offsets, running = [], 0
    for i in range(ranges):
        offsets.append((i, running))
        running += counts.get(i, 0)
    spark = df.sparkSession
    # At most max_ranges rows: a checked bound, so broadcasting it is safe.
    offset_table = spark.createDataFrame(offsets, "_range int, _offset bigint")
    position = F.col("_pos") - F.shiftleft(F.col("_range").cast("bigint"), _POSITION_BITS)
    ranked = (stored.join(F.broadcast(offset_table), "_range")
              .withColumn(rank_col, F.col("_offset") + position + 1)
              .drop("_range", "_pos", "_offset"))
    return ranked, n
