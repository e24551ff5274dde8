"""Vector codes, hard negatives and shards against brute force, with odd rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fillwatch.llm import hard_negatives, sharding, vector_codes

VECTORS = "vec_id long, label long, vector array<long>, code string, rank int"


def random_vectors(count, dims, reach, seed, labels=3):
    rng = np.random.default_rng(seed)
    return [(int(i), int(rng.integers(labels)), rng.integers(-reach, reach + 1, dims).tolist()) for i in rng.permutation(count)]


def frame(spark, rows):
    """Rows with columns whose names the results use too."""
    return spark.createDataFrame([(*row, "x", 0) for row in rows], VECTORS)


def plain_codes(rows, parts, entries, rounds):
    """The same quantiser with direct distances."""
    rows = sorted(rows, key=lambda r: (r[0], r[2]))
    cut = np.array([r[2] for r in rows]).reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        codes = distances.argmin(2)
        for part, entry in [] if last else np.ndindex(books.shape[:2]):
            if (codes[:, part] == entry).any():
                books[part, entry] = cut[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((r[0], r[1], "".join(f"{c:02x}" for c in code), int(d.min(1).sum()), digest) for r, code, d in zip(rows, codes, distances))


@pytest.mark.parametrize(("dims", "parts", "reach"), [(12, 4, 2), (16, 2, 5000), (8, 8, 1)])
def test_vector_codes_equal_direct_distances(spark, dims, parts, reach):
    rows = random_vectors(300, dims, reach, seed=dims)
    rows += rows[:5]  # repeated rows count each
    odd = [(900, 1, None), (901, None, [0] * (dims - 1) + [None])]
    found = vector_codes.compress_vectors(frame(spark, rows + odd), parts, entries=7, rounds=3)
    assert sorted(map(tuple, found.select("vec_id", "label", "code", "error", "codebooks_sha256").collect())) == plain_codes(rows, parts, 7, 3)


def test_vector_codes_of_few_short_or_no_vectors(spark):
    assert vector_codes.compress_vectors(frame(spark, []).limit(0)).count() == 0
    few = vector_codes.compress_vectors(frame(spark, [(1, None, [5, 5, 5]), (2, 0, [5, 5]), (3, 0, [])]), parts=2).collect()
    assert [(r.vec_id, r.code, r.error) for r in sorted(few)] == [(1, "0000", 0), (2, "0001", 0), (3, "0201", 0)]
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress_vectors(frame(spark, [(1, 0, [1 << 40])]), parts=1).count()


def test_transform_keeps_parts_and_orders_them_by_sign_changes():
    parts = vector_codes.Parts(30, 4)
    values = np.random.default_rng(1).integers(-99, 99, (20, 30))
    assert (parts.backward(parts.forward(values)).reshape(20, -1)[:, :30] == values).all()
    unit = np.zeros((1, 8), np.int64)
    patterns = np.array([vector_codes.Parts(8, 1).forward(np.roll(unit + (np.arange(8) == 0), i, 1))[0, 0] for i in range(8)]).T
    assert (patterns[:, 1:] != patterns[:, :-1]).sum(1).tolist() == list(range(8))


def plain_negatives(anchors, rows, positives, negatives):
    found = []
    for anchor_id, label, vector in anchors:
        scored = sorted(((-int(np.dot(vector, v)), i, l) for i, l, v in rows if i != anchor_id and len(v) == len(vector)))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            band = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found += [(anchor_id, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(band, 1)]
    return sorted(found)


@pytest.mark.parametrize(("dims", "reach"), [(11, 2), (64, 300), (8, 1 << 26)])
def test_hard_negatives_equal_brute_force(spark, dims, reach):
    rows = random_vectors(400, dims, reach, seed=reach)
    odd = [(1000, None, [1] * dims), (None, 1, [1] * dims), (1001, 1, None), (1002, 1, [None] * dims)]
    other_length = [(1003, 0, [1, 2]), (1004, 1, [1, 1]), (1005, 0, [2, 1]), (1006, 0, [])]
    anchors = [r for r in rows if r[0] % 20 == 0] + other_length[:1]
    found = hard_negatives.hard_negatives(
        frame(spark, anchors + odd), frame(spark, rows + other_length + odd), 3, 4, rows_per_block=64, anchors_per_block=5)
    expected = plain_negatives(anchors, rows + other_length, 3, 4)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 50


def test_hard_negatives_without_rows(spark):
    none, some = frame(spark, []), frame(spark, [(1, 0, [1]), (2, 0, [1])])
    assert [hard_negatives.hard_negatives(a, b).count() for a, b in [(none, none), (some, none), (none, some), (some, some)]] == [0] * 4


def test_table_lookups_give_inner_products():
    rng = np.random.default_rng(3)
    for dims, reach in [(1, 1), (8, 100), (19, 5000)]:
        a, b = rng.integers(-reach, reach, (5, dims)), rng.integers(-reach, reach, (50, dims))
        assert (hard_negatives.scores(hard_negatives.bit_planes(b), hard_negatives.subset_sums(a)) == a @ b.T).all()


def test_shards_hold_every_record_and_grow_without_moves(spark, tmp_path):
    random.seed(2)
    rows = [(i, f"text {i}", i, "a") for i in range(4000)] + [(None, f"no id {i}", 0, None) for i in range(400)] + [(7, None, 7, "b")] * 300 + [(None, None, 0, "")]
    records = spark.createDataFrame(rows, "doc_id long, text string, shard long, slot string")
    sharding.write_shards(records, str(tmp_path / "shards"), [1, 1, 2, 0])
    found = sharding.read_shards(spark, str(tmp_path / "shards")).collect()
    assert sorted((tuple(r.record) for r in found), key=str) == sorted(rows, key=str)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sorted(slots) == [0, 1, 2]
    by_id = {(r.record.doc_id, r.record.text): r.shard for r in found if r.record.doc_id != 7}
    sizes = [sum(s == shard for s in by_id.values()) / len(by_id) for shard in range(3)]
    assert max(abs(size - share) for size, share in zip(sizes, [0.25, 0.25, 0.5])) < 0.03

    grown = records.where("doc_id is not null").select(*[sharding.shard_of(F.col("doc_id"), w).alias(n) for n, w in (("old", [1, 1, 2]), ("new", [1, 1, 2, 1]))])
    assert grown.where("old != new and new != 3").count() == 0 and 0.15 < grown.where("new = 3").count() / grown.count() < 0.25
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), [0, 0])


def test_no_records_make_no_shards(spark, tmp_path):
    assert sharding.write_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), [1, 1]).count() == 0


def test_anchor_copies_are_shuffled_not_broadcast(spark):
    rows = frame(spark, random_vectors(60, 4, 9, 5))
    found = hard_negatives.hard_negatives(rows.where("vec_id < 5"), rows)
    found.collect()  # the join is settled while the query runs
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
