"""Connected components of links between documents, safe for documents with very many links.

Labels start as the documents' own ids.  Each round hands every label to the
linked documents and then to the label's own label, so that chains shorten by
half or more.  All joins are between stored tables, whose busy keys adaptive
execution can split, and minimums are taken before rows travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.session import work_dir

MAX_ROUNDS = 100


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which also cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node."""
    both = links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a"))
    both = stored(both.distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    for _ in range(MAX_ROUNDS):
        named = labels.select(F.col("node").alias("a"), "component")
        heard = both.join(named, "a").select(F.col("b").alias("node"), "component")
        # A node also tells its label, so that two labels that meet in it become one.
        told = both.join(named, "a").select("b", F.col("component").alias("node")).join(
            labels.withColumnRenamed("node", "b"), "b").select("node", "component")
        least = labels.union(heard).union(told).groupBy("node").agg(F.min("component").alias("component"))
        least = stored(least, "labels")
        jump = least.select(F.col("node").alias("component"), F.col("component").alias("further"))
        shorter = stored(least.join(jump, "component").select("node", F.col("further").alias("component")), "labels")
        changed = shorter.join(labels.withColumnRenamed("component", "before"), "node").where("component != before").limit(1).count()
        labels = shorter
        if not changed:
            return labels
    raise RuntimeError("the components did not settle")
