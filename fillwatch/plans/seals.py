"""Chained seals over the audit ledger, which prove that recorded findings were not changed since.

Every ledger run has a digest over its findings, and every run's seal covers
that digest and the seal before it.  Seals are stored apart from the ledger.
Whoever changes, adds or removes a finding changes its run's seal and all
later ones, which no longer match the stored ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.functions.timeutil import utc_text
from fillwatch.plans.store import VersionedTable
from fillwatch.schemas import LEDGER_SCHEMA

SEAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_digest", T.StringType()),
        T.StructField("seal", T.StringType()),
    ]
)
STORED_SCHEMA = T.StructType([*SEAL_SCHEMA.fields, T.StructField("sealing", T.StringType())])


def finding_digest() -> Column:
    """SHA-256 of a ledger row: its columns in order, each as byte length, colon and value, or ``-`` for NULL."""
    parts = []
    for field in LEDGER_SCHEMA.fields:
        is_time = isinstance(field.dataType, T.TimestampType)
        text = utc_text(F.col(field.name), "yyyy-MM-dd HH:mm:ss.SSSSSS") if is_time else F.col(field.name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each run's sorted row digests as they stream by, repeats once; a run is never held whole."""
    run, state, count, first, last = None, None, 0, None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"run_id": [run], "row_count": [count], "run_digest": [state.hexdigest()], "first_detected": pa.array([first], pa.int64())}
        )

    for batch in batches:
        for run_id, digest, detected in zip(*(batch.column(name).to_pylist() for name in ("run_id", "digest", "detected"))):
            if state is None or run_id != run:
                if state is not None:
                    yield closed()
                run, state, count, first, last = run_id, hashlib.sha256(), 0, detected, None
            if digest != last:
                state.update(digest.encode("ascii"))
                count, first, last = count + 1, min(first, detected), digest
    if state is not None:
        yield closed()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seal = ""
    for batch in batches:
        seals = []
        for digest in batch.column("run_digest").to_pylist():
            seal = hashlib.sha256((seal + digest).encode("ascii")).hexdigest()
            seals.append(seal)
        columns = {name: batch.column(name) for name in ("run_id", "row_count", "run_digest")}
        yield pa.RecordBatch.from_pydict({**columns, "seal": seals})


def ledger_seals(ledger: DataFrame) -> DataFrame:
    """One row per run: distinct findings, digest and chained seal.

    Runs follow each other by their earliest detection time, then ``run_id``.
    Exact repeated rows count once.  Rows are digested in parallel.  SHA-256 of
    a whole run has to read its row digests one after the other, so each run's
    64-byte digests pass through one task, sorted on disk if need be and never
    held in memory; the chain then reads one row per run.
    """
    rows = ledger.select("run_id", finding_digest().alias("digest"), F.unix_micros("detected_at").alias("detected"))
    runs = rows.repartition("run_id").sortWithinPartitions("run_id", "digest").mapInArrow(
        _run_digests, "run_id string, row_count long, run_digest string, first_detected long"
    )
    return runs.repartition(1).sortWithinPartitions("first_detected", "run_id").mapInArrow(_chain, SEAL_SCHEMA)


class SealStore:
    """Seals of the ledger runs, kept apart from the ledger they prove."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/seals", STORED_SCHEMA, "sealing")

    def read(self) -> DataFrame:
        return self.table.read().select(*SEAL_SCHEMA.fieldNames())

    def differences(self, seals: DataFrame) -> DataFrame:
        """Stored runs whose seal no longer holds: ``run_id, stored_seal, seal, reason``.

        A run is CHANGED if its own findings differ, MISSING if the ledger
        lacks it, and FOLLOWS_CHANGE if only something before it differs.
        """
        now = seals.select("run_id", "seal", F.col("run_digest").alias("_digest"), F.lit(True).alias("_present"))
        stored = self.read().select("run_id", F.col("seal").alias("stored_seal"), F.col("run_digest").alias("_stored_digest"))
        reason = (
            F.when(F.col("_present").isNull(), F.lit("MISSING"))
            .when(F.col("_digest") != F.col("_stored_digest"), F.lit("CHANGED"))
            .when(F.col("seal") != F.col("stored_seal"), F.lit("FOLLOWS_CHANGE"))
        )
        return stored.join(now, "run_id", "left").withColumn("reason", reason).where("reason is not null").select("run_id", "stored_seal", "seal", "reason")

    def seal(self, ledger: DataFrame, sealing: str) -> DataFrame:
        """Check the stored seals against ``ledger``, then add those of new runs as one unit named ``sealing``.

        Returns the differences found.  While there are any, nothing is added:
        a new seal would cover, and so confirm, the altered findings.
        """
        seals = ledger_seals(ledger).persist()
        try:
            differing = self.differences(seals)
            found = differing.collect()  # at most one row per run
            if not found:
                fresh = seals.join(self.read().select("run_id"), "run_id", "left_anti")
                self.table.append_partition(fresh.withColumn("sealing", F.lit(sealing)), sealing)
            return ledger.sparkSession.createDataFrame(found, differing.schema)
        finally:
            seals.unpersist()
