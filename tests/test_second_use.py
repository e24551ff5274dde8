"""Stores and streams that are used again: later feeds, later files, repeated batches."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import counted
from pyspark.sql import functions as F

from fillwatch.operators import ledger_views, pricing
from fillwatch.plans import ledger, runs
from fillwatch.schemas import FEED_SCHEMA, FILL_SCHEMA, LEDGER_SCHEMA, ORDER_SCHEMA
from fillwatch.sources import feed, files

DAY = dt.datetime(2026, 3, 2, 15, 0, tzinfo=dt.timezone.utc)


def fill(trade, order="O1", quantity=10, minutes=0, price="10.00"):
    return (trade, order, "A", "X", "BUY", quantity, Decimal(price), DAY + dt.timedelta(minutes=minutes))


def order(name="O1", quantity=100, limit="10.00"):
    return (name, "A", "X", "BUY", quantity, Decimal(limit), DAY)


def message(seq, trade, quantity="10"):
    return (seq, DAY, trade, "O1", "A", "X", "BUY", quantity, "10.00", "2026-03-02 15:00:00.000000")


def test_two_feeds_with_one_highest_number_both_land(spark, tmp_path):
    store = runs.FillStore.seeded(spark, str(tmp_path / "fills"), spark.createDataFrame([], FILL_SCHEMA))
    first = spark.createDataFrame([message(1, "T1"), message(9, "T2"), message(5, "T0", "x")], FEED_SCHEMA)
    second = spark.createDataFrame([message(2, "T3"), message(9, "T2")], FEED_SCHEMA)
    added = [sorted(r.trade_id for r in runs.land_fill_feed(store, f, str(tmp_path / "bad")).collect()) for f in (first, second, first, second)]
    assert added == [["T1", "T2"], ["T3"], [], []]
    assert len([n for n in files.list_names(spark, str(tmp_path / "bad")) if n.startswith("batch_id=")]) == 2


def test_a_feed_is_checked_once_for_quarantine_and_trades(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([message(1, "T1"), message(2, "T2"), message(3, "T3", "x")], FEED_SCHEMA)
    store = runs.FillStore.seeded(spark, str(tmp_path / "fills"), spark.createDataFrame([], FILL_SCHEMA))
    added = runs.land_fill_feed(store, counted(rows, seen), str(tmp_path / "bad"), "b1")
    assert sorted(r.trade_id for r in added.collect()) == ["T1", "T2"]
    assert [r.trade_id for r in spark.read.parquet(str(tmp_path / "bad" / "batch_id=b1")).collect()] == ["T3"]
    assert seen.value == 3


def test_merging_a_batch_again_later_changes_nothing(spark, tmp_path):
    state = runs.ReconciliationState(spark, str(tmp_path / "state"))
    state.build(spark.createDataFrame([order(), order("O2")], ORDER_SCHEMA), spark.createDataFrame([fill("T1")], FILL_SCHEMA))
    a, b = (spark.createDataFrame([fill(t)], FILL_SCHEMA) for t in ("T2", "T3"))
    totals = []
    for batch, name in ((a, "a"), (b, "b"), (a, "a")):
        state.merge(batch, name)
        totals.append({r.order_id: r.total_executed_quantity for r in state.read_totals().collect()})
    assert totals == [{"O1": 20, "O2": 0}, {"O1": 30, "O2": 0}, {"O1": 30, "O2": 0}]
    assert state.deltas.read().where("order_id = 'O2'").count() == 0


def test_a_merge_stopped_halfway_is_finished(spark, tmp_path):
    state = runs.ReconciliationState(spark, str(tmp_path / "state"))
    state.build(spark.createDataFrame([order()], ORDER_SCHEMA), spark.createDataFrame([fill("T1")], FILL_SCHEMA))
    batch = spark.createDataFrame([fill("T2")], FILL_SCHEMA)
    state._apply(batch, "a")
    state.merge(batch, "a")
    assert state.read_totals().first().total_executed_quantity == 20


def test_a_merge_reads_only_the_dates_of_its_batch(spark, tmp_path):
    state = runs.ReconciliationState(spark, str(tmp_path / "state"))
    day = 24 * 60
    undated = ("T9", "O1", "A", "X", "BUY", 1, Decimal("10.00"), None)
    first = spark.createDataFrame([fill(f"T{i}", minutes=i * day) for i in range(5)] + [undated], FILL_SCHEMA)
    state.build(spark.createDataFrame([order()], ORDER_SCHEMA), first)
    repeats = [fill("T3", minutes=3 * day), undated]
    near = state.applied_near(spark.createDataFrame(repeats, FILL_SCHEMA))
    assert near.select(F.input_file_name()).distinct().count() == 2 and {r.trade_id for r in near.collect()} == {"T3", "T9"}
    assert [r.trade_id for r in state.applied_near(first.where("trade_id = 'T1'")).collect()] == ["T1"]
    state.merge(spark.createDataFrame([*repeats, fill("T10", quantity=7, minutes=3 * day)], FILL_SCHEMA), "b")
    assert state.read_totals().first().total_executed_quantity == 58


def test_a_run_of_the_stored_ledger_is_not_exported(spark, tmp_path):
    known = (1, "DROPPED_FILL_BREAK", "HIGH", "A", "X", "O1", None, "m", DAY, "old-run")
    store = ledger.LedgerStore.seeded(spark, str(tmp_path / "ledger"), spark.createDataFrame([known], LEDGER_SCHEMA))
    orders, fills = spark.createDataFrame([order()], ORDER_SCHEMA), spark.createDataFrame([], FILL_SCHEMA)
    assert runs.surveillance_run(store, orders, fills, "old-run").count() == 0
    assert files.list_names(spark, str(tmp_path / "ledger")) == []


def test_fine_thresholds_are_exact(spark):
    orders = spark.createDataFrame([order(limit="0.81")], ORDER_SCHEMA)
    fills = spark.createDataFrame([fill("T1", price="0.82")], FILL_SCHEMA)
    flagged = [pricing.off_market_incidents(orders, fills, t).count() for t in (0.0123456, 0.0123457, 0.012345679012345678, 0.0123456790123457)]
    assert flagged == [1, 0, 1, 0]  # 1/81 = 0.01234567901234567901...
    with pytest.raises(ValueError):
        pricing.threshold_literal(1e-25)


def test_a_number_with_a_line_feed_is_malformed(spark):
    # Made up for the test: a deliberately corrupted quantity.
    rows = spark.createDataFrame([message(1, "T1", "10\n"), message(2, "T2")], FEED_SCHEMA)
    assert [r.trade_id for r in feed.load_fill_feed(rows).collect()] == ["T2"]


def test_review_sample_picks_one_row_of_an_id_on_any_layout(spark):
    rows = [(i, "DROPPED_FILL_BREAK", s, "A", "X", "O1", None, "m", DAY, "r") for i in range(30) for s in ("HIGH", "LOW")]
    samples = [
        sorted(map(tuple, ledger_views.incident_review_sample(spark.createDataFrame(r, LEDGER_SCHEMA).repartition(n), 3).collect()), key=str)
        for r, n in ((rows, 1), (rows[::-1], 7))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 25
