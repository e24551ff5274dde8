"""Mix documents of several sources to target weights.

Every source gets its share of the mix by weight.  A source may be repeated
at most ``max_epochs`` times; what it cannot fill is shared out among the
others by their weights, again and again until no source is above its limit.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwatch.llm.components import stored
from fillwatch.llm.texts import documents
from fillwatch.operators.ordering import with_global_position

WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sources: DataFrame, cycle: tuple[float, ...], share: float, max_epochs: int) -> DataFrame:
    """``source, source_size, docs, target`` for the stored table ``sources(source, source_size, docs)``.

    Targets add up to ``share`` times all sizes, or to all limits if those are
    lower.  Sources weigh ``cycle`` in turn, in code-point order with null last.

    Sources may be as many as web domains, so they stay in Spark.  All that a
    round of filling needs to know is, for each of the few weights, the size of
    the sources that are full and the number of those that are not.
    """
    weights = {place: Fraction(weight) for place, weight in enumerate(cycle)}
    placed = with_global_position(sources, [F.col("source").asc_nulls_last()], "place", start=0).withColumn("place", F.col("place") % len(cycle))
    size = sources.agg(F.sum("source_size")).first()[0] or 0
    total = min(Fraction(share) * size, Fraction(max_epochs) * size)
    full_up_to, per_weight = {place: -1 for place in weights}, Fraction(0)
    while True:
        full = F.col("source_size") <= _by_place(full_up_to, "long")
        state = placed.groupBy("place").agg(F.sum(F.when(full, F.col("source_size"))).alias("full"), F.count_if(~full).alias("open")).collect()
        open_weight = sum(weights[r.place] * r.open for r in state)
        if not open_weight:
            break
        per_weight = (total - max_epochs * sum(r.full or 0 for r in state)) / open_weight
        before, full_up_to = full_up_to, {place: floor(per_weight * weight / max_epochs) for place, weight in weights.items()}
        if full_up_to == before:
            break
    shares = _by_place({place: float(per_weight * weight) for place, weight in weights.items()}, "double")
    target = F.when(F.col("source_size") <= _by_place(full_up_to, "long"), (F.col("source_size") * max_epochs).cast("double")).otherwise(shares)
    return placed.select("source", "source_size", "docs", target.alias("target"))


def _by_place(values: dict[int, float], kind: str) -> Column:
    """The value of each row's place in the cycle of weights."""
    return F.element_at(F.array(*[F.lit(values[i]).cast(kind) for i in range(len(values))]), F.col("place").cast("int") + 1)


def mix_sources(
    sized: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: int = 2, seed: int = 7
) -> DataFrame:
    """Number of copies that the mix takes of each row of ``sized(doc_id, source, size)``.

    Sources weigh ``cycle`` in turn, in code-point order with null last, and
    the mix holds ``share`` times all sizes.  Every document is taken
    ``floor(target / source size)`` times, and the documents that come first in
    a seeded random order once more, as far as the target allows.  Returns ``doc_id, source, size, source_size,
    target, copies, taken``; rows of size 0 are never taken.

    The random order is cut into buckets whose sums show where each source
    reaches its target, so that only the rows of that one bucket need a running
    sum; buckets and their rows number about the square root of the source's
    rows.  Totals per source are joined by Spark's own choice, which broadcasts
    them only where they are small.
    """
    order = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), -F.col("size").cast("long")), F.lit(seed))  # rows without an id spread by size
    keyed = sized.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("size").cast("long"), order.alias("order"))
    rows = stored(keyed, "source-mix")

    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), "sources")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    plan = fill_targets(sources, cycle, share, max_epochs).select(
        F.col("source").alias("of"), "source_size", "target", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("rest"),
        F.ceil(F.col("docs") / F.greatest(F.lit(256), F.floor(F.sqrt("docs")))).alias("buckets"))
    planned = rows.join(stored(plan, "targets"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    planned = planned.withColumn("bucket", F.floor((F.shiftright("order", 32) + (1 << 31)) * F.col("buckets") / (1 << 32)))

    # The bucket in which each source reaches the rest of its target, and what the buckets before it hold.
    sums = planned.groupBy("source", "bucket", "rest").agg(F.sum("size").alias("held"))
    upto = Window.partitionBy("source").orderBy("bucket")
    cut = (
        sums.withColumn("upto", F.sum("held").over(upto)).where("upto - held < rest and upto >= rest")
        .selectExpr("source as of", "bucket as cut", "upto - held as before")
    )
    placed = planned.join(stored(cut, "cuts"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    at_cut = F.coalesce(F.col("bucket") == F.col("cut"), F.lit(False))
    near = placed.where(at_cut).groupBy("source").applyInPandas(_fill_up, placed.withColumn("extra", F.lit(0)).schema)
    others = placed.where(~at_cut).withColumn("extra", F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False)).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0)
    mixed = near.unionByName(others).withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def _fill_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Take the rows of one bucket in their random order, leaving out those that would exceed the target.

    The order is begun at several rows and the closest fill kept, which matters for sources of a few documents.
    """
    rows = rows.sort_values(["order", "doc_id", "size"]).reset_index(drop=True)
    rest, sizes = rows["rest"].iloc[0] - rows["before"].iloc[0], rows["size"].tolist()
    least, chosen = rest + 1, []
    for start in range(min(len(sizes), 64)):
        left, taken = rest, []
        for i in (*range(start, len(sizes)), *range(start)):
            if sizes[i] <= left:
                left -= sizes[i]
                taken.append(i)
        if left < least:
            least, chosen = left, taken
        if least <= 0.001 * rest:
            break
    return rows.assign(extra=rows.index.isin(chosen).astype("int32"))


def document_size() -> Column:
    """Number of words of the column ``text``; a null one has none."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of documents."""
    return docs.select("doc_id", "source", document_size().alias("size"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of 1.5 times all words takes each document, no source more than twice."""
    return mix_sources(sized_documents(documents(spark, tables_dir))).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
