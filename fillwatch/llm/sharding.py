"""Place records in weighted shards by rendezvous hashing, so that more shards move few records.

Every shard draws a number for a record from the record's key, scaled by the
shard's weight, and the lowest draw takes the record.  Key and shards alone
decide, wherever and whenever the record is placed.  A further shard draws as
well and takes only the records for which its draw is the lowest; no record
moves between the shards that were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.llm.components import stored
from fillwatch.llm.texts import documents
from fillwatch.session import work_dir


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that takes ``key``; shard ``i`` gets a share of ``weights[i]`` of all keys.

    Keys of different types are equal if their texts are.  A shard of weight 0
    takes nothing.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative and not all 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
            draws.append(F.struct((-F.ln((bits + 0.5) / float(1 << 53)) / float(weight)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def write_shards(records: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id", otherwise: str = "text") -> DataFrame:
    """Write ``records`` to ``folder/shard=<n>/``, whole and as column ``record``; return :func:`read_shards` of it.

    A record without a key is placed by its column ``otherwise``, so that such
    records spread too.  Repeated rows are records each.  Spark deals the rows
    by shard and cuts large shards into files of its advisory partition size,
    so no task holds a whole shard, whatever the keys.
    """
    placed = records.select(F.struct("*").alias("record"), shard_of(F.coalesce(F.col(key).cast("string"), F.col(otherwise).cast("string")), weights).alias("shard"))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return read_shards(records.sparkSession, folder, placed.schema)


def read_shards(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """``record, shard, slot`` of every record; slots count a shard's records from 0, file after file.

    Only shards without any record need their ``schema`` told.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(folder).select("record", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Stored, so that the planner knows its size and need not shuffle the records to join it.
    starts = stored(files.select("file", before.alias("start")), "shard-files")
    return rows.join(starts, "file").select("record", "shard", (F.col("start") + F.col("row")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents in ``shards`` equal shards, as read back from them, with the shard each would have among one more."""
    placed = write_shards(documents(spark, tables_dir), work_dir(spark, "shards"), [1] * shards)
    data = F.coalesce(F.col("record.text"), F.lit("")).cast("binary")
    key = F.coalesce(F.col("record.doc_id").cast("string"), F.col("record.text"))
    return placed.select(
        "record.doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(key, [1] * (shards + 1)).alias("grown_shard"),
    )
