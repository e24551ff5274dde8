"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the one before kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwatch.llm.components import stored
from fillwatch.llm.language import UNDETERMINED, fit_language_model, identify_languages
from fillwatch.llm.near_duplicates import near_duplicates
from fillwatch.llm.sentence_pieces import encode_pieces
from fillwatch.llm.source_mix import document_size, mix_sources, sized_documents
from fillwatch.llm.texts import documents
from fillwatch.llm.toxicity import score_toxicity, store_toxicity_model


def _whole(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no column of the row can clash with a new one."""
    return docs.select(F.struct("*").alias("document"), "text")


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity network, trained on the labelled ones, finds more likely toxic than not."""
    model = store_toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(_whole(docs), model, "document").where("score < 0.5").select("document.*")


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is uncertain, going by the documents with a stated one."""
    found = identify_languages(_whole(docs), fit_language_model(docs), "document")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5)).select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows without an id stay.

    Rows that share an id are documents each if their texts differ, and one if
    they do not.  Of a group, the document with the smallest id is kept.
    """
    digest = F.coalesce(F.sha2("text", 256), F.lit(""))
    whole = docs.where("doc_id is not null").select(F.struct("*").alias("document"), "doc_id", "text", digest.alias("digest"))
    distinct = whole.groupBy("doc_id", "digest").agg(F.count("*").alias("rows"))
    # Numbers in the order of the ids, one for each pair of id and text.
    numbers = distinct.repartitionByRange("doc_id", "digest").sortWithinPartitions("doc_id", "digest").withColumn("number", F.monotonically_increasing_id())
    numbered = stored(whole.join(stored(numbers, "numbers"), ["doc_id", "digest"]).select("number", "rows", "document"), "numbered")
    found = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "document.text"))
    copies = stored(found.where("not kept").select(F.col("doc_id").alias("number")).distinct(), "copies")
    left = numbered.join(copies, "number", "left_anti")
    once = left.where("rows = 1").unionByName(left.where("rows > 1").dropDuplicates(["number"]))
    return once.select("document.*").unionByName(docs.where("doc_id is null"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights; a repeated document is several rows.

    Rows that agree in id, source and size are taken equally often.
    """
    mix = mix_sources(sized_documents(docs))
    copies = mix.groupBy(F.struct("doc_id", "source", "size").alias("key")).agg(F.max("copies").alias("copies"))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), document_size().alias("size"))
    whole = docs.select(F.struct("*").alias("document"), key.alias("key"))
    taken = whole.join(stored(copies.where("copies > 0"), "copies"), "key")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids``: the SentencePiece ids of every document of the mix."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``, storing what each returns."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
