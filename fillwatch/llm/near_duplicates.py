"""Groups of near-duplicate documents, by an inverted join over MinHash signatures.

A document is the set of its word shingles, and its signature the least value
of that set under each of ``COORDINATES`` hash functions.  Two sets with a
Jaccard similarity of 0.8 agree in fewer than ``MATCHES`` coordinates about
twice in ten million times, so candidates must agree in that many:

* Prefix: such a pair shares one of the first ``COORDINATES - MATCHES + 1``
  coordinate values in any common order, so a document is posted under those
  alone, rare values first.
* Skip: values that more than ``LONG_LIST`` documents hold are not posted at
  all.  Documents that then have too few values left are *crowded*: they have
  many relatives.  Among themselves they are joined on their rarest shingles,
  each against one central document of every list; only documents that this
  leaves in different groups are compared further.  Crowded documents may share
  whole passages with very many others, so a pair counts as a candidate only
  if it also agrees in enough bits of a wider signature.

Candidates are confirmed on the full sets.  Exact copies are one class from
the start, so they never make pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillwatch.llm.components import smallest_linked, stored
from fillwatch.llm.texts import WordHasher, documents, shingles

COORDINATES = 32
MATCHES = 13
LONG_LIST = 32
_PREFIX = COORDINATES - MATCHES + 1
# One bit of the least value under each of 512 more hash functions.  Sets with a similarity of 0.8 agree in nine bits of ten and
# in fewer than 416 less than once in a hundred million times; sets that share half of their union agree in three of four.
WIDE_WORDS, WIDE_MATCHES = 8, 416
_WIDE = [f"w{i}" for i in range(WIDE_WORDS)]


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, a key of the shingle set and the signature of every document; the last two null without words."""
    factors = np.random.default_rng(29).integers(1 << 62, size=COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                counts, keys, signatures = [], [], []
                for words in hasher([value.as_py() for value in part.column("text")]):
                    own = shingles(words, size)
                    counts.append(len(own))
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                    least = [(own * f).min() >> np.uint64(32) for f in factors] if len(own) else None
                    signatures.append(None if least is None else np.array(least, np.uint32).view(np.int32).tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
                    ["doc_id", "n_shingles", "key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, key binary, signature array<int>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of every document and its wide signature."""
    factors = np.random.default_rng(31).integers(1 << 62, size=(64 * WIDE_WORDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def widely_signed(own: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), np.iinfo(np.uint64).max)
        for at in range(0, len(own), 1024):
            least = np.minimum(least, (own[at:at + 1024] * factors).min(1))
        return np.packbits((least >> np.uint64(20)).astype(np.uint8) & 1).view(np.int64)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [shingles(words, size).view(np.int64) for words in hasher([value.as_py() for value in part.column("text")])]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate(sets)))
                wide = np.stack([widely_signed(own.view(np.uint64)) for own in sets], 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, *map(pa.array, wide)], ["node", "shingles", *_WIDE])

    return docs.select("doc_id", "text").mapInArrow(collect, "node long, shingles array<long>, " + ", ".join(f"{w} long" for w in _WIDE))


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _enough(common: Column, sizes: Column, percent: int) -> Column:
    """Whether ``common`` shared shingles of two sets with ``sizes`` in all make ``percent`` of their union."""
    return 100 * common >= percent * (sizes - common)


def _widely_alike(prefix: str) -> Column:
    """Whether two crowded documents agree in enough bits; the other one's columns start with ``prefix``."""
    differing = sum((F.bit_count(F.col(w).bitwiseXOR(F.col(prefix + w))) for w in _WIDE), F.lit(0))
    return differing <= 64 * WIDE_WORDS - WIDE_MATCHES


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").where(_enough(common, F.size("of_a") + F.size("of_b"), percent)).select("a", "b")


def _value(value: str | Column, pos: str) -> Column:
    """A coordinate and its value as one number."""
    value = F.col(value) if isinstance(value, str) else value
    return (F.shiftleft(F.col(pos).cast("long"), 32) + value.bitwiseAND(F.lit(0xFFFFFFFF))).alias("value")


def _signature_candidates(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs that agree in enough coordinates, and the nodes that are crowded."""
    values = classes.select("node", F.posexplode("signature")).select("node", "pos", _value("col", "pos"))
    frequent = stored(values.groupBy("value").count().where(F.col("count") > LONG_LIST).select("value"), "frequent-values")
    skipped = values.join(frequent, "value").groupBy("node").agg(F.collect_set("pos").alias("skipped"))
    posted = stored(classes.join(skipped, "node", "left").select(
        "node", "signature", F.array_except(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), F.coalesce("skipped", F.array().cast("array<int>"))).alias("kept")), "posted")
    postings = posted.select("node", "signature", F.explode(F.slice("kept", 1, _PREFIX)).alias("pos")).select(
        "node", _value(F.get("signature", "pos"), "pos"))
    in_list = Window.partitionBy("value")
    lists = stored(postings.withColumn("held", F.count("*").over(in_list)).where("held > 1").drop("held"), "postings")
    pairs = lists.withColumnRenamed("node", "a").join(lists.withColumnRenamed("node", "b"), "value").where("a < b").select("a", "b").distinct()
    left, right = (posted.select(F.col("node").alias(x), F.col("signature").alias(f"of_{x}")) for x in "ab")
    same = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    similar = pairs.join(left, "a").join(right, "b").where(same >= MATCHES).select("a", "b").distinct()
    return stored(similar, "similar"), posted.where(F.size("kept") < _PREFIX).select("node").distinct()


def _crowded_lists(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n, rest`` and the wide signature for the shingles under which each crowded document is posted.

    These are its rarest, as many as it can lack and still be similar enough
    to any other; ``rest`` counts the shingles from that one on, the most that
    two documents can share if it is the first they share.
    """
    held = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = stored(held.groupBy("shingle").count().where("count > 1"), "shared-shingles")
    own = Window.partitionBy("node")
    ranked = stored(held.join(shared, "shingle"), "crowded-shingles").withColumn(
        "rest", F.count("*").over(own) - F.row_number().over(own.orderBy("count", "shingle")) + 1)
    posted = ranked.where(100 * F.col("rest") >= percent * F.col("n")).select("shingle", "node", "n", "rest")
    return stored(posted.join(sets.select("node", *_WIDE), "node"), "crowded-lists")


def _central_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Every document of a list with the one that has the fewest rarer shingles."""
    centre = stored(lists.groupBy("shingle").agg(F.min(F.struct(F.col("n") - F.col("rest"), "node", "n", "rest", *_WIDE)).alias("c")), "centres")
    possible = _enough(F.least("rest", "c.rest"), F.col("n") + F.col("c.n"), percent) & _widely_alike("c.")
    return lists.join(centre, "shingle").where((F.col("node") != F.col("c.node")) & possible).select(*_pairs(F.col("node"), F.col("c.node"))).distinct()


def _remaining_pairs(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list that lie in different groups so far and can still be similar enough."""
    grouped = lists.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    grouped = stored(grouped, "grouped-lists")
    main = grouped.groupBy("shingle").agg(
        F.min_by("group", F.struct(F.col("n") - F.col("rest"), "node")).alias("main"), F.min("n").alias("least"),
        F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    main = stored(main, "mixed-lists")
    outside = grouped.join(main, "shingle").where(
        (F.col("group") != F.col("main")) & _enough(F.col("rest").cast("long"), F.col("n") + F.col("least"), percent))
    outside = stored(outside.select("shingle", *(F.col(c).alias(f"x_{c}") for c in ("node", "n", "rest", "group", *_WIDE))), "outside")
    possible = _enough(F.least("rest", "x_rest"), F.col("n") + F.col("x_n"), percent) & _widely_alike("x_")
    return grouped.join(outside, "shingle").where((F.col("group") != F.col("x_group")) & possible).select(*_pairs(F.col("node"), F.col("x_node"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` linked by shingle sets with a Jaccard similarity of ``percent``.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return, with A-Z lower-cased.  A text of fewer than
    ``shingle_words`` words is one shingle; one without words is linked with
    nothing.  ``percent`` may not be under 80, for which the signatures are
    laid out.

    Returns ``doc_id, n_shingles, component_id, kept``: the smallest id of the
    group, and whether the document has it.  Rows that share an id are taken
    for one document in several pieces.  A row without an id is kept and has
    no group.  Other columns play no part.
    """
    if percent < 80:
        raise ValueError("signatures are laid out for similarities of 80 percent and more")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signed(rows, shingle_words), "signed")
    usable = signed.where("key is not null and doc_id is not null")
    least = usable.groupBy("key").agg(F.min("doc_id").alias("node"))
    classes = stored(least.join(usable.withColumnRenamed("doc_id", "node").drop("n_shingles"), ["key", "node"]).dropDuplicates(["key"]), "classes")

    similar, crowded = _signature_candidates(classes)
    crowded = stored(crowded, "crowded")
    needed = similar.select("a").union(similar.select("b")).union(crowded).distinct().withColumnRenamed("a", "doc_id")
    sets = stored(_shingle_sets(rows.join(stored(needed, "needed"), "doc_id", "left_semi"), shingle_words), "shingle-sets")
    lists = _crowded_lists(sets.join(crowded, "node", "left_semi"), percent)

    # First one link per document, to its smallest relative or a central document; then what is still apart.
    first = similar.groupBy("b").agg(F.min("a").alias("a")).select("a", "b").union(_central_pairs(lists, percent)).distinct()
    links = stored(_confirmed(stored(first, "first-pairs"), sets, percent), "first-links")
    groups = smallest_linked(links)
    of_a, of_b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    apart = similar.join(of_a, "a", "left").join(of_b, "b", "left").where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")
    rest = stored(apart.union(_remaining_pairs(lists, groups, percent)).distinct(), "remaining-pairs")
    groups = smallest_linked(links.union(_confirmed(rest, sets, percent)))

    named = stored(classes.join(groups, "node", "left").select("key", F.coalesce("component", "node").alias("component_id")), "named")
    found = signed.join(named, "key", "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=4)
