"""Incident revisions, the committed trade store and ledger seals: repeats, restarts and tampering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import counted, demo_orders_and_fills, feed, fills, orders
from conftest import rows_of_spark
from fillwatch.plans import jobs, revisions, seals, trade_store
from fillwatch.schemas import FEED_SCHEMA, INCIDENT_COLUMNS
from fillwatch.sources import files
from fillwatch.sources.tables import load_audit_ledger
from test_dense_tables import full_difference


def message(seq, trade, order, quantity, px="100.00", account="A", symbol="S", side="BUY", time="2026-08-14 09:31:00.000000"):
    return (seq, 100, trade, order, account, symbol, side, quantity, px, time)


def test_revisions_equal_two_full_cycles(spark, sf0001):
    order_rows, stored = jobs._inputs(spark, sf0001)
    found = jobs.incident_revisions(spark, sf0001).collect()
    expected = full_difference(order_rows, stored, jobs.fill_corrections_merge(spark, sf0001))
    assert {tuple(r[c] for c in INCIDENT_COLUMNS): (r.count_before, r.count_after) for r in found} == expected


def test_late_fill_clears_a_dropped_order_and_replays_change_nothing(spark):
    order_rows = orders(spark, [("o1", "A", "S", "BUY", 10, 100, 0), ("o2", "A", "S", "BUY", 10, 100, 0)])
    stored = fills(spark, [("t2", "o2", "A", "S", "BUY", 10, 100, 5)])
    late = [message(1, "t1", "o1", "4"), message(2, "t1", "o1", "10")]
    once = revisions.incident_revisions(order_rows, stored, feed(spark, late)).collect()
    assert [(r.incident_type, r.order_id, r.count_before, r.count_after, r.revision) for r in once] == [("DROPPED_FILL_BREAK", "o1", 1, 0, "CLEARED")]
    assert revisions.incident_revisions(order_rows, stored, feed(spark, late * 2)).collect() == once
    invalid = feed(spark, [message(3, "t3", "o1", "ten")])
    for nothing in (invalid, spark.createDataFrame([], FEED_SCHEMA)):
        assert revisions.incident_revisions(order_rows, stored, nothing).count() == 0


def test_trade_store_holds_every_trade_once_after_a_stop(spark, tmp_path, monkeypatch):
    order_rows, fill_rows = demo_orders_and_fills(spark)
    store = trade_store.TradeStore(spark, str(tmp_path))
    first = trade_store.judged_trades(order_rows, fill_rows.where("trade_id != 'TRD_1000'"))
    store.commit(first)
    assert rows_of_spark(store.read()) == rows_of_spark(first)
    judged = trade_store.judged_trades(order_rows, fill_rows.union(fill_rows))

    def stop(*_):
        raise OSError("stopped before the marker")

    with monkeypatch.context() as patched:
        patched.setattr(files, "write_text", stop)
        with pytest.raises(OSError):
            store.commit(judged)
    assert rows_of_spark(store.read()) == rows_of_spark(first)
    for _ in range(2):
        store.commit(judged)
        assert store.read().count() == 14
        assert {r.trade_id: r.held_for for r in store.held().collect()} == {
            "TRD_9902": ["VOLUME_DRIFT_MISMATCH"],
            "TRD_9903_B": ["WASH_TRADE_DETECTED"],
            "TRD_9903_S": ["WASH_TRADE_DETECTED"],
            "TRD_9904": ["OFF_MARKET_PRICE_SPIKE"],
        }
        assert store.committed().count() == 10


def test_trades_are_judged_from_few_reads_whatever_repeats_or_is_missing(spark):
    order_rows = orders(spark, [("o1", "A", "S", "BUY", 5, 10, 0), ("o2", "A", "S", "SELL", 5, 10, 0), ("o3", "B", "S", "BUY", 2, 10, 0)])
    rows = [
        ("t1", "o1", "A", "S", "BUY", 5, 10, 1),
        ("t2", "o2", "A", "S", "SELL", 5, 10, 11),
        ("t3", "o3", "B", "S", "BUY", 1, 10, 1),
        ("t3", "o3", "B", "S", "BUY", 1, 10, 2),
        (None, None, "B", "S", "SELL", 1, 10, 3),
        ("t4", "o9", None, "S", None, 1, 10, 3),
        ("t5", None, "C", "S", "BUY", 1, 10, None),
    ]
    seen = spark.sparkContext.accumulator(0)
    judged = trade_store.judged_trades(order_rows, counted(fills(spark, rows * 3), seen)).collect()
    assert sorted((r.trade_id or "", *r.held_for) for r in judged) == [
        ("", "missing_value"),
        ("t1", "WASH_TRADE_DETECTED"),
        ("t2", "WASH_TRADE_DETECTED"),
        ("t3", "duplicate_trade_id"),
        ("t3", "duplicate_trade_id"),
        ("t4", "missing_value", "orphan_fill"),
        ("t5", "missing_value"),
    ]
    assert seen.value <= 2 * len(rows * 3)


def test_seals_prove_changes(spark, sf0001, tmp_path):
    ledger = load_audit_ledger(spark, sf0001)
    runs = sorted(r.run_id for r in ledger.select("run_id").distinct().collect())
    old, new = ledger.where(F.col("run_id") != runs[-1]), ledger
    store = seals.SealStore(spark, str(tmp_path))
    assert store.seal(old, "monday").count() == 0
    sealed = rows_of_spark(store.read())
    assert store.seal(new.unionByName(new.limit(5)).repartition(7), "tuesday").count() == 0
    assert store.read().count() == len(runs) and not sealed - rows_of_spark(store.read())
    assert store.seal(new, "tuesday").count() == 0

    victim = runs[len(runs) // 2]
    changed = new.withColumn("severity", F.when(F.col("run_id") == victim, F.lit("LOW")).otherwise(F.col("severity")))
    reasons = {r.run_id: r.reason for r in store.seal(changed, "wednesday").collect()}
    assert reasons == {victim: "CHANGED"} | {r: "FOLLOWS_CHANGE" for r in runs if r > victim}
    gone = store.differences(seals.ledger_seals(new.where(F.col("run_id") != victim)))
    assert {r.run_id: r.reason for r in gone.collect()} == {victim: "MISSING"} | {r: "FOLLOWS_CHANGE" for r in runs if r > victim}
    assert store.read().count() == len(runs)


def test_revisions_do_not_search_all_fills_again(spark, tmp_path):
    """What is compared before and after comes from small tables, not from the whole fills table."""
    placed = orders(spark, [("O1", "A", "S", "BUY", 10, 100, 0)])
    fills(spark, [("T1", "O1", "A", "S", "BUY", 4, 100, 1), ("T2", "O2", "B", "S", "BUY", 4, 100, 1)]).write.parquet(str(tmp_path / "all"))
    corrections = fills(spark, [("T1", "O1", "A", "S", "BUY", 10, 100, 1)])
    revised = revisions.revised_incidents(placed, spark.read.parquet(str(tmp_path / "all")), corrections)
    assert [(row.incident_type, row.revision) for row in revised.collect()] == [("VOLUME_DRIFT_MISMATCH", "CLEARED")]
    assert not [path for path in revised.inputFiles() if str(tmp_path) in path]
