"""Gaps in a message-number sequence, found without a single-task window.

Consecutive values are compared inside each range partition of a global sort
(a window partitioned by the partition index, so each task holds one range
partition), and across partition edges through a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwatch.operators.ordering import sorted_partitions


def sequence_gaps(df: DataFrame, seq: str, time: str) -> DataFrame:
    """Runs of missing values between consecutive distinct ``seq`` values.

    One row per consecutive pair a < b with b - a > 1: first_missing a + 1,
    last_missing b - 1, missing_count, and the (least) ``time`` of a and of b.
    """
    values = df.where(F.col(seq).isNotNull()).groupBy(seq).agg(F.min(time).alias("_t"))
    tagged = sorted_partitions(values, [F.col(seq)])
    within = Window.partitionBy("_part").orderBy(F.col(seq))
    inner = tagged.select(
        F.lag(seq).over(within).alias("a"),
        F.col(seq).alias("b"),
        F.lag("_t").over(within).alias("ta"),
        F.col("_t").alias("tb"),
    ).where(F.col("a").isNotNull())
    edges = tagged.groupBy("_part").agg(
        F.min_by(F.struct(F.col(seq).alias("v"), F.col("_t").alias("t")), F.col(seq)).alias("lo"),
        F.max_by(F.struct(F.col(seq).alias("v"), F.col("_t").alias("t")), F.col(seq)).alias("hi"),
    )
    by_part = Window.orderBy("_part")
    across = edges.select(
        F.lag("hi").over(by_part).alias("prev"),
        F.col("lo"),
    ).where(F.col("prev").isNotNull()).select(
        F.col("prev.v").alias("a"), F.col("lo.v").alias("b"), F.col("prev.t").alias("ta"), F.col("lo.t").alias("tb")
    )
    pairs = inner.unionByName(across)
    return pairs.where(F.col("b") - F.col("a") > 1).select(
        (F.col("a") + 1).alias("first_missing"),
        (F.col("b") - 1).alias("last_missing"),
        (F.col("b") - F.col("a") - 1).alias("missing_count"),
        F.col("ta").alias("received_before"),
        F.col("tb").alias("received_after"),
    )
