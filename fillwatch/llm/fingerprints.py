"""Document fingerprints by consistent weighted sampling.

A document is a bag of terms: its pairs of neighbouring words, weighted by how
often they occur.  Each of the fingerprint's samples picks one term and one
level of its weight, by random numbers that depend on the term alone, so that
two documents agree in a sample with a probability equal to their generalised
Jaccard similarity (the sum of the smaller weights over the sum of the larger
ones).  See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwatch.llm.texts import WordHasher, documents, held_in_worker, mix64
from fillwatch.session import work_dir

SAMPLES = 64
_BLOCK = 128  # terms sampled at once, to bound memory
_EMPTY = np.zeros(SAMPLES, np.uint16)


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers that grow with the hashes."""
    return -np.log1p(-((hashes >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52)


class WeightedSampler:
    """Samples of weighted terms, given by 64-bit hashes.

    Ioffe's draws for a term and sample are a rate r and a value c, both
    gamma(2, 1), and a uniform shift b.  They are made from three independent
    exponential numbers x, y and z: c = x + y, r = log(c / x) + z and
    b = z / r.  The term's value at level t is then log(x) - r * t, and the
    least one is taken.  A term of weight 1 is at level 0 and needs x alone,
    which grows with one hash of the term and the sample.
    """

    def __init__(self, seed: int = 17):
        self._salts = np.random.default_rng(seed).integers(0, 2**64, (SAMPLES, 1), np.uint64)

    def __call__(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 16-bit code of term and level per sample."""
        if not len(terms):
            return _EMPTY
        # At level 0 first: a term at a higher level has a lesser value there, so it is still found below.
        picked = np.min([mix64(terms[i:i + _BLOCK] + self._salts).min(1) for i in range(0, len(terms), _BLOCK)], 0)
        least, levels, sample = np.log(_exponential(picked)), np.zeros(SAMPLES, np.uint64), np.arange(SAMPLES)
        heavy = np.flatnonzero(weights > 1)
        for i in range(0, len(heavy), _BLOCK):
            block = heavy[i:i + _BLOCK]
            hashes = mix64(terms[block] + self._salts)
            x, y, z = (_exponential(h) for h in (hashes, mix64(hashes + np.uint64(1)), mix64(hashes + np.uint64(2))))
            rate = np.log1p(y / x) + z
            level = np.floor((np.log(weights[block]) + z) / rate)
            values = np.log(x) - rate * level
            best = values.argmin(1)
            lesser = values[sample, best] < least
            least = np.where(lesser, values[sample, best], least)
            picked = np.where(lesser, hashes[sample, best], picked)
            levels = np.where(lesser, level[sample, best].astype(np.uint64), levels)
        return (mix64(picked + mix64(levels)) >> np.uint64(48)).astype(np.uint16)


class Fingerprinter:
    """Fingerprints of texts, as arrays of 16-bit codes."""

    def __init__(self):
        self._hashes, self._sampler = WordHasher(), WeightedSampler()

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for words in self._hashes(texts):
            pairs = mix64(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words
            terms, counts = np.unique(pairs, return_counts=True)
            found.append(self._sampler(terms, counts))
        return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of samples that agree."""
    return float((a == b).mean())


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as many first characters of the following one."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _rows(ids: list, texts: list[str], following: list[str], prints: list[np.ndarray], next_prints: list[np.ndarray], fingerprints: Fingerprinter) -> dict:
    edited = [edited_text(a, b) for a, b in zip(texts, following)]
    edited_prints = fingerprints(edited)
    as_text = lambda p: p.astype(">u2").tobytes().hex()
    return {
        "doc_id": ids, "n_chars": [len(t) for t in texts], "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": list(map(as_text, prints)), "edited_fingerprint": list(map(as_text, edited_prints)),
        "near_edited": list(map(likeness, prints, edited_prints)), "near_next": list(map(likeness, prints, next_prints)),
    }


def fingerprint_with_edits(docs: DataFrame, docs_per_part: int = 2048, max_parts: int = 50_000) -> DataFrame:
    """Fingerprint each text of ``docs(doc_id, text)``, an edited form of it, and compare both and the next document's.

    The next document is the one that follows in descending order of
    ``doc_id`` (nulls last, rows of one id by text); the first follows the
    last.  A null text counts as empty; empty texts have equal fingerprints.
    Other columns play no part.

    The texts are sorted once over many tasks.  A task lacks only what follows
    its last row, so each sets that row aside with its first one, and the few
    rows set aside are finished from each other.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, fingerprints, held = TaskContext.get().partitionId(), held_in_worker("fingerprinter", Fingerprinter), None
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")),
            ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int64()), ("text", pa.string()), ("first", pa.string())])
        first = None
        for batch in batches:
            for at in range(0, len(batch), 512):
                piece = batch.slice(at, 512)
                ids, texts = piece.column("doc_id").to_pylist(), [t or "" for t in piece.column("text").to_pylist()]
                prints = fingerprints(texts)
                first = texts[0] if first is None else first
                if held:
                    ids, texts, prints = [held[0], *ids], [held[1], *texts], [held[2], *prints]
                held = ids.pop(), texts[-1], prints[-1]
                if ids:
                    rows = _rows(ids, texts[:-1], texts[1:], prints[:-1], prints[1:], fingerprints)
                    yield pa.RecordBatch.from_pylist([dict(zip(rows, r)) for r in zip(*rows.values())], schema)
        if held:
            yield pa.RecordBatch.from_pylist([{"doc_id": held[0], "text": held[1], "first": first, "part": part}], schema)

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    n_parts = min(max_parts, -(-rows.select("doc_id").count() // docs_per_part) or 1)
    order = [rows.doc_id.desc(), rows.text.asc()]
    rows.repartitionByRange(n_parts, rows.doc_id.desc()).sortWithinPartitions(*order).mapInArrow(
        fingerprint, f"{_COLUMNS}, part long, text string, first string").write.parquet(path)
    made = spark.read.parquet(path)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fingerprints = held_in_worker("fingerprinter", Fingerprinter)
        for rows in batches:
            texts, following = rows["text"].tolist(), rows["following"].tolist()
            yield pd.DataFrame(_rows(
                rows["doc_id"].astype("Int64").tolist(), texts, following, fingerprints(texts), fingerprints(following), fingerprints))

    # Each part's last row is followed by the first one of the next part that has rows.  Only part numbers meet in one window.
    edges = made.where("part is not null")
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = edges.select("part", F.coalesce(F.lead("part").over(order), F.min("part").over(whole)).alias("next"))
    heads = edges.select(F.col("part").alias("next"), F.col("first").alias("following"))
    finished = edges.join(after, "part").join(heads, "next").select("doc_id", "text", "following").mapInPandas(finish, _COLUMNS)
    return made.where("part is null").drop("part", "text", "first").unionByName(finished)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited form and with the next document."""
    return fingerprint_with_edits(documents(spark, tables_dir))
