"""Mine hard negatives: rows of another label that score nearly as well with an anchor as its positives do.

All scores are exact inner products, computed by table lookups instead of
multiplications (the method of the Four Russians).  For every eight components
of an anchor, a table holds the sums of all 256 subsets of them.  A candidate
is stored as bit planes: plane ``k`` has bit ``k`` of every component, eight to
a byte.  A byte looks up what its set bits add, and the planes are shifted and
added up to the whole score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwatch.llm.components import stored


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes ``(plane, vector, group)`` of whole numbers in two's complement; the last plane holds the signs."""
    width = int(max(np.abs(vectors).max(initial=0), 1)).bit_length() + 1
    return np.stack([np.packbits((vectors >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(width)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables ``(group, subset, anchor)``: what each subset of eight components of an anchor adds up to."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        tables[:, 1 << i : 2 << i] = tables[:, : 1 << i] + groups[:, i, None]
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products ``(anchor, vector)`` of the vectors behind ``planes`` with the anchors behind ``tables``."""
    total = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        total *= 2
        for group, table in enumerate(tables):
            np.take(table, planes[plane, :, group], axis=0, out=found, mode="clip")
            if plane == len(planes) - 1:
                total -= found
            else:
                total += found
    return np.ascontiguousarray(total.T)


def _best(score: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, ties to the smaller id."""
    if len(rows) > 4 * k:
        some = score[rows]
        rows = rows[some >= np.partition(some, len(some) - k)[len(some) - k]]
    return rows[np.lexsort((ids[rows], -score[rows]))[:k]]


def _blocks(rows: DataFrame, size: int, as_planes: bool) -> DataFrame:
    """``rows(vec_id, label, vector, ...)`` in blocks of one vector length; further columns become lists."""
    others = [f for f in rows.schema.fields if f.name != "vector"]
    names = [f.name for f in others]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                alike = np.flatnonzero(lengths == dims)
                for at in range(0, len(alike), size):
                    some = batch.take(pa.array(alike[at : at + size]))
                    vectors = some.column("vector").flatten().to_numpy().reshape(len(some), dims)
                    data = bit_planes(vectors).tobytes() if as_planes else vectors.tobytes()
                    whole = pa.array([0, len(some)], pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dims], pa.int32()), pa.array([data], pa.binary()), *[pa.ListArray.from_arrays(whole, some.column(n)) for n in names]],
                        ["dims", "data", *names])

    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in others)
    return rows.mapInArrow(pack, f"dims int, data binary, {lists}")


def _meet(anchors: DataFrame, candidates: DataFrame, choose, schema: str, anchors_per_block: int) -> DataFrame:
    """Run ``choose(anchor, score, ids, labels)`` for every anchor and block of candidates of its length.

    Blocks of candidates are dealt over a fixed number of groups, and every
    block of anchors is sent once to each group.  The join must shuffle: the
    planner does not see how these copies add up and would broadcast them.
    """
    groups = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(anchors, anchors_per_block, as_planes=False).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("of"), "dims", F.struct("*").alias("anchors"))
    dealt = candidates.withColumn("of", F.pmod(F.xxhash64("vec_id", "data"), F.lit(groups)).cast("int"))
    names = [name for name in anchors.columns if name != "vector"]
    columns = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                dims, of = batch.column("dims")[at].as_py(), batch.column("anchors")[at]
                ids, labels = (batch.column(name)[at].values.to_numpy() for name in ("vec_id", "label"))
                planes = np.frombuffer(batch.column("data")[at].as_buffer(), np.uint8)
                planes = planes.reshape(-1, len(ids), -(-dims // 8)) if dims else np.zeros((1, len(ids), 0), np.uint8)
                vectors = np.frombuffer(of["data"].as_buffer(), np.int64).reshape(-1, dims) if dims else np.zeros((len(of["vec_id"]), 0), np.int64)
                small = dims * int(np.abs(vectors).max(initial=0)) << len(planes) < 1 << 31
                found = scores(planes, subset_sums(vectors.astype(np.int32 if small else np.int64))).astype(np.int64, copy=False)
                rows = [choose(dict(zip(names, values)), score, ids, labels)
                        for values, score in zip(zip(*[of[name].values.to_pylist() for name in names]), found)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*map(_flat, rows))], columns)

    def _flat(chosen: list[tuple]) -> list[np.ndarray]:
        """One array per column from pieces whose first values stand for all their rows."""
        pieces = [np.broadcast_arrays(*piece) for piece in chosen]
        return [np.concatenate([piece[i] for piece in pieces] or [np.zeros(0, np.int64)]) for i in range(len(columns))]

    return dealt.join(asked.hint("merge"), ["of", "dims"]).drop("of").mapInArrow(search, schema)


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
    rows_per_block: int = 4096, anchors_per_block: int = 128,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a band below the positive's score.

    ``anchors`` and ``rows`` hold ``vec_id``, ``label`` and ``vector``: whole
    numbers and lists of them.  An anchor's positives are its ``positives``
    highest scores among the other rows of its label.  A negative's score must
    lie between ``low_percent`` and ``high_percent`` of the positive's, both
    included, so a negative positive-score has none.  Equal scores go by the
    smaller ``vec_id``; scores are exact below 2**56.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, fewer where there are fewer.

    Rows with a null in these columns or in the vector take no part.  Vectors
    meet only vectors of their length, and an anchor never a row of its own id;
    of anchors that share an id, the one with the least vector counts.  Repeated
    rows are candidates each.
    """
    usable = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"

    def typed(table: DataFrame) -> DataFrame:
        return table.where(usable).selectExpr("cast(vec_id as long) vec_id", "cast(label as long) label", "cast(vector as array<long>) vector")

    asked = typed(anchors).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("least")).select("vec_id", "least.label", "least.vector")
    candidates = stored(_blocks(typed(rows), rows_per_block, as_planes=True), "bit-planes")

    def alike(anchor: dict, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        best = _best(score, ids, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives)
        return [(anchor["vec_id"], ids[best], score[best])]

    found = _meet(asked, candidates, alike, "anchor_id long, positive_id long, positive_score long", anchors_per_block)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    per_anchor = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("place", "positive_id", "positive_score")).alias("positives"))
    with_positives = stored(asked.join(per_anchor, "vec_id"), "anchors")

    def unlike(anchor: dict, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        other, hundredfold, chosen = labels != anchor["label"], 100 * score, []
        for positive in anchor["positives"]:
            reach = positive["positive_score"]
            near = np.flatnonzero(other & (hundredfold >= low_percent * reach) & (hundredfold <= high_percent * reach))
            best = _best(score, ids, near, negatives)
            chosen.append((anchor["vec_id"], positive["place"], positive["positive_id"], reach, ids[best], score[best]))
        return chosen

    schema = "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = _meet(with_positives, candidates, unlike, schema, anchors_per_block)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on a grid of 1/256.

    A seventh of the rows, those whose id divides by seven, are moved to the
    next of ten labels first, so that labels and vectors disagree in places.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    usable = table.where("label is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    scaled = usable.selectExpr(
        "vec_id", "case when vec_id % 7 = 0 then (label + 1) % 10 else label end as label",
        "transform(embedding, x -> cast(floor(256 * cast(x as double)) as long)) as vector")
    return hard_negatives(scaled.where("vec_id % 100 = 0"), scaled)
