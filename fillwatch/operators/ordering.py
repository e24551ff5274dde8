"""Consecutive positions in a global sort order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are sorted with a range-partitioned ``orderBy`` (the busiest key
is split over many tasks), stored with their places so that the partition
boundaries stay fixed, and numbered as ``offset(partition) + position within partition``.  The
offsets come from one count per partition: a table whose size is bounded by
the number of partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwatch.session import written

_LOW_BITS = (1 << 33) - 1


def sorted_partitions(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Sort globally and pin the result, tagging each row's partition and position.

    Adds ``_part`` (partition index in sort order) and ``_idx`` (0-based
    position within the partition).  Storing both keeps the sampled range
    boundaries from changing between the evaluations that follow.  The rows are
    stored before the sort too, which reads its input twice: for the boundaries
    and for the rows.
    """
    row_id = F.monotonically_increasing_id()
    placed = written(df, "unsorted").orderBy(*order).select(
        "*", F.shiftright(row_id, 33).alias("_part"), (row_id.bitwiseAND(F.lit(_LOW_BITS))).alias("_idx"))
    return written(placed, "sorted")


def partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each partition: one row per partition, safe to broadcast."""
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))


def with_global_position(df: DataFrame, order: list[Column | str], name: str = "position", start: int | Column = 1) -> DataFrame:
    """Add ``name``: consecutive positions from ``start`` in the given sort order."""
    tagged = sorted_partitions(df, order)
    offsets = partition_offsets(tagged)
    start_col = start if isinstance(start, Column) else F.lit(start)
    positioned = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + F.col("_idx")).cast("bigint")
    )
    return positioned.drop("_part", "_idx", "_offset")
