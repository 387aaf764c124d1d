"""Row numbers in a sorted order, without a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breachlens.session import written

#: Spark's row ids hold the partition above this many bits.
PARTITION_SHIFT = 33


def number_rows(frame: DataFrame, group: list[str], order: list[str | Column], number: str, table: str) -> DataFrame:
    """Add ``number``: the place, from 0, of each row of a group in the given order.

    The table is dealt to tasks by ranges of group and order, so a group of any size
    is shared among them.  A row's place is its place in its own range plus the sizes
    of the group's earlier ranges.  Groups must not be null."""
    keys = [*group, *order]
    dealt = written(frame.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("row_at", F.monotonically_increasing_id()), table)
    ranged = dealt.withColumn("row_range", F.shiftright("row_at", PARTITION_SHIFT))
    counts = ranged.groupBy(*group, "row_range").agg(F.min("row_at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*group).orderBy("row_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*group, "row_range",
                           (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(shifts, [*group, "row_range"]).select(
        *frame.columns, (F.col("row_at") + F.col("shift")).alias(number))
