"""Compress vectors to a few small codes by product quantisation, exactly and in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in its position's codebook.  Parts and entries are compared by
their Walsh-Hadamard transforms: sums and differences only, which keep squared
distances up to a factor, the padded length.  Smooth parts have most of their
weight in the first coefficients of sequency order, so a few of them usually
tell that an entry cannot be the nearest, and the rest are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwatch.llm.components import stored

_BLOCK = 4096


def _transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform over the last axis, whose length is a power of two, in natural order."""
    shape, step = values.shape, 1
    while step < shape[-1]:
        pairs = values.reshape(*shape[:-1], -1, 2, step)
        a, b = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack((a + b, a - b), -2).reshape(shape)
        step *= 2
    return values


def _sequency(size: int) -> np.ndarray:
    """Natural places of the transform's coefficients by how often their pattern changes sign."""
    patterns = _transform(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(1))


class Parts:
    """How vectors of ``dims`` components become ``count`` transformed parts and back.

    Where the length does not divide by the number of parts, and up to the
    power of two that the transform needs, zeros are added; they change no
    distance.
    """

    def __init__(self, dims: int, count: int):
        self.count, self.length = count, max(1, -(-dims // count))
        self.padded = 1 << (self.length - 1).bit_length()
        self._order = _sequency(self.padded)

    def forward(self, vectors: np.ndarray) -> np.ndarray:
        """Coefficients ``(vector, part, place)`` in sequency order."""
        whole = np.zeros((len(vectors), self.count * self.length), vectors.dtype)
        whole[:, : vectors.shape[1]] = vectors
        parts = np.zeros((len(vectors), self.count, self.padded), vectors.dtype)
        parts[:, :, : self.length] = whole.reshape(len(vectors), self.count, self.length)
        return _transform(parts)[..., self._order]

    def backward(self, coefficients: np.ndarray) -> np.ndarray:
        """Components of transformed parts; also of their sums."""
        natural = np.empty_like(coefficients)
        natural[..., self._order] = coefficients
        return _transform(natural)[..., : self.length] // self.padded


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and the scaled squared distance; both arguments are transformed.

    The entry that leads after a quarter of the coefficients is measured in
    full.  Entries whose sum passes that distance are out; the others go on.
    """
    size = parts.shape[1]
    cut = max(1, size // 4)
    sums = ((parts[:, None, :cut] - entries[None, :, :cut]) ** 2).sum(2)
    lead = sums.argmin(1)
    bar = ((parts - entries[lead]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bar[:, None])
    reached = sums[row, entry]
    for start in range(cut, size, cut):
        stretch = slice(start, start + cut)
        reached = reached + ((parts[row, stretch] - entries[entry, stretch]) ** 2).sum(1)
        still = reached <= bar[row]
        row, entry, reached = row[still], entry[still], reached[still]
    best = np.full(sums.shape, np.iinfo(np.int64).max)
    best[row, entry] = reached
    code = best.argmin(1)
    return code, best[np.arange(len(best)), code]


def _coefficient_blocks(vectors: DataFrame, parts: Parts) -> DataFrame:
    """Vectors in blocks: their ids and labels as lists and their coefficients as bytes."""
    ids, labels = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                some = batch.slice(at, _BLOCK)
                lists = some.column("vector")
                lengths = lists.value_lengths().to_numpy()
                block = np.zeros((len(some), max(1, lengths.max())), np.int64)
                block[np.arange(block.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                coefficients = parts.forward(block)
                if parts.padded * (2 * int(np.abs(coefficients).max())) ** 2 >= 1 << 63:
                    raise OverflowError("components are too large for exact distances in 64 bits")
                whole = pa.array([0, len(some)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(whole, some.column("vec_id")), pa.ListArray.from_arrays(whole, some.column("label")),
                     pa.array([coefficients.astype("<i4").tobytes()], pa.binary())],
                    ["vec_id", "label", "coefficients"])

    return vectors.select("vec_id", "label", "vector").mapInArrow(pack, f"vec_id array<{ids}>, label array<{labels}>, coefficients binary")


def _read(value: pa.Scalar, parts: Parts) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), "<i4").reshape(-1, parts.count, parts.padded).astype(np.int64)


def _means(blocks: DataFrame, parts: Parts, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it."""
    entries = books.shape[1]

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for value in batch.column("coefficients"):
                block = _read(value, parts)
                for part in range(parts.count):
                    code, _ = nearest(block[:, part], books[part])
                    members = (code == np.arange(entries)[:, None]).astype(np.int64)
                    sums[part] += members @ block[:, part]
                    counts[part] += members.sum(1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(used, pa.int64()), "parts": pa.array(counts.ravel()[used], pa.int64()),
            "sums": pa.array(list(sums.reshape(-1, parts.padded)[used]), pa.list_(pa.int64()))})

    tallied = blocks.select("coefficients").mapInArrow(tally, "entry long, parts long, sums array<long>")
    totals = tallied.groupBy("entry").agg(F.sum("parts").alias("parts"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(parts.padded)])
    moved = books.copy()
    for entry, count, *sums in totals.collect():  # one row per codebook entry
        mean = parts.backward(np.array(sums, object)) // count
        whole = np.zeros((1, parts.count * parts.length), np.int64)
        whole[0, : parts.length] = mean
        moved[divmod(entry, entries)] = parts.forward(whole)[0, 0]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of ``vectors(vec_id, label, vector)``, whose components are whole numbers.

    The codebooks start as the parts of the ``entries`` vectors with the
    smallest ``vec_id`` and are refined ``rounds`` times over all vectors.
    Returns ``vec_id, label, code`` (two hex digits a part), ``error`` (squared
    distances to the entries, summed) and ``codebooks_sha256``, the digest of
    all entries' components.

    Rows whose vector is null or holds a null are left out, repeated rows count each, and vectors
    that are shorter than others end in zeros.  With fewer vectors than
    entries, the codebooks are smaller; there may be up to 256.  Only sums per codebook entry reach the
    driver process.
    """
    present = vectors.select("vec_id", "label", "vector").where("vector is not null and not exists(vector, x -> x is null)")
    layout = Parts(present.agg(F.max(F.size("vector"))).first()[0] or 0, parts)
    first = [row.vector for row in present.orderBy("vec_id", "vector").limit(entries).collect()]
    start = np.zeros((len(first), layout.count * layout.length), np.int64)
    for row, vector in zip(start, first):
        row[: len(vector)] = vector
    books = layout.forward(start).transpose(1, 0, 2).copy()
    blocks = stored(_coefficient_blocks(present, layout), "vector-parts")
    for _ in range(rounds):
        books = _means(blocks, layout, books)
    digest = hashlib.sha256(",".join(map(str, layout.backward(books).ravel().tolist())).encode()).hexdigest()
    ids, labels = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, value in enumerate(batch.column("coefficients")):
                block = _read(value, layout)
                found = [nearest(block[:, part], books[part]) for part in range(layout.count)]
                codes = np.stack([code for code, _ in found], 1).astype(np.uint8)
                error = sum(distance for _, distance in found) // layout.padded
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[at].values, batch.column("label")[at].values, pa.array([code.tobytes().hex() for code in codes]), pa.array(error, pa.int64())],
                    ["vec_id", "label", "code", "error"])

    coded = blocks.mapInArrow(encode, f"vec_id {ids}, label {labels}, code string, error long")
    return coded.withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings on a grid of 1/4096, with each one's error and that of its label."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    usable = table.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    scaled = usable.selectExpr("vec_id", "label", "transform(embedding, x -> cast(floor(4096 * cast(x as double)) as long)) as vector")
    codes = stored(compress_vectors(scaled), "vector-codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", "codebooks_sha256", "label")
