"""The demo scenario end to end: exactly four findings in the ledger."""

from __future__ import annotations

import datetime as dt

import builders
from builders import demo_orders_and_fills
from fillwatch.plans import ledger, runs
from fillwatch.plans.cycle import surveillance_incidents
from fillwatch.session import work_dir

EXPECTED = [
    (1, "DROPPED_FILL_BREAK", "HIGH", "ACC_1001", "GS", "ORD_9901", None,
     "Order ORD_9901 placed for 500 shares but 0 fills recorded in trade ledger."),
    (2, "VOLUME_DRIFT_MISMATCH", "MEDIUM", "ACC_1002", "AAPL", "ORD_9902", None,
     "Order quantity (1000) does not match executed total (600). Drift: 400 units."),
    (3, "WASH_TRADE_DETECTED", "CRITICAL", "ACC_BAD_ACTOR", "NVDA", "ORD_9903_B,ORD_9903_S", "TRD_9903_B,TRD_9903_S",
     "Self-matching execution pattern on NVDA within 2.0s window."),
    (4, "OFF_MARKET_PRICE_SPIKE", "HIGH", "ACC_1003", "MSFT", "ORD_9904", "TRD_9904",
     "Execution price (550.0) deviated by 30.95% from limit price (420.0)."),
]

WHEN = dt.datetime(2026, 8, 14, 16, 0, tzinfo=dt.timezone.utc)


def test_cycle_finds_the_four_planted_anomalies(spark):
    o, f = demo_orders_and_fills(spark)
    got = sorted(tuple(r) for r in surveillance_incidents(o, f).collect())
    assert got == sorted(tuple(e[1:]) for e in EXPECTED)


def test_run_writes_four_numbered_rows_and_survives_a_read_back(spark):
    o, f = demo_orders_and_fills(spark)
    store = ledger.LedgerStore(spark, work_dir(spark, "demo-ledger"))
    added = runs.surveillance_run(store, o, f, "demo-01", WHEN)
    rows = sorted(tuple(r)[:8] for r in added.collect())
    assert rows == EXPECTED
    stored = store.read().collect()
    assert len(stored) == 4
    assert {r["run_id"] for r in stored} == {"demo-01"}
    assert {r["detected_at"].astimezone(dt.timezone.utc) for r in stored} == {WHEN}


def test_rerun_of_a_run_id_adds_nothing_and_a_new_run_adds_higher_ids(spark):
    o, f = demo_orders_and_fills(spark)
    store = ledger.LedgerStore(spark, work_dir(spark, "demo-ledger"))
    runs.surveillance_run(store, o, f, "demo-01", WHEN)
    before = sorted(tuple(r) for r in store.read().collect())
    assert runs.surveillance_run(store, o, f, "demo-01", WHEN).count() == 0
    assert sorted(tuple(r) for r in store.read().collect()) == before
    again = runs.surveillance_run(store, o, f, "demo-02", WHEN)
    ids = sorted(r["violation_id"] for r in again.collect())
    assert ids == [5, 6, 7, 8]
    after = sorted(tuple(r) for r in store.read().where("run_id = 'demo-01'").collect())
    assert after == before


def test_run_exports_report_and_log_lines(spark):
    o, f = demo_orders_and_fills(spark)
    root = work_dir(spark, "demo-ledger")
    store = ledger.LedgerStore(spark, root)
    runs.surveillance_run(store, o, f, "demo-01", WHEN)
    report = spark.read.parquet(store.record_path("reports", "demo-01"))
    assert report.columns == ["violation_id", "incident_type", "severity", "account_id", "symbol", "violation_details"]
    assert report.count() == 4
    lines = sorted(r.value for r in spark.read.text(store.record_path("audit_log", "demo-01")).collect())
    assert lines[0].startswith("2026-08-14 16:00:00,000 | [WARNING] | [")
    assert any("| Account: ACC_BAD_ACTOR | Details: Self-matching" in line for line in lines)


def test_empty_inputs_give_an_empty_ledger_with_the_full_schema(spark):
    o, f = demo_orders_and_fills(spark)
    store = ledger.LedgerStore(spark, work_dir(spark, "empty-ledger"))
    added = runs.surveillance_run(store, o.limit(0), f.limit(0), "empty-01", WHEN)
    assert added.count() == 0
    assert added.columns == [
        "violation_id", "incident_type", "severity", "account_id", "symbol", "order_id", "trade_id",
        "violation_details", "detected_at", "run_id",
    ]
    assert store.read().count() == 0


def test_bad_parameters_stop_the_run_before_any_write(spark):
    import pytest

    o, f = demo_orders_and_fills(spark)
    store = ledger.LedgerStore(spark, work_dir(spark, "bad-ledger"))
    for window, threshold in ((-1.0, 0.1), (float("nan"), 0.1), (10.0, -0.1), (10.0, float("inf"))):
        with pytest.raises(ValueError):
            runs.surveillance_run(store, o, f, "bad-01", WHEN, window, threshold)
    assert store.table.current_path() is None


def test_existing_runs_are_found_in_the_base_and_in_appended_runs(spark):
    base = builders.ledger(
        spark,
        [
            (1, "WASH_TRADE_DETECTED", "CRITICAL", "A", "X", "O1", "T1", "made up", dt.datetime(2026, 8, 13, 21, 30), "sv-a"),
            (2, "WASH_TRADE_DETECTED", "CRITICAL", "A", "X", "O1", "T2", "made up", dt.datetime(2026, 8, 13, 21, 30), "sv-b"),
        ],
    )
    store = ledger.LedgerStore.seeded(spark, work_dir(spark, "seeded-ledger"), base)
    orders, fills = demo_orders_and_fills(spark)
    runs.surveillance_run(store, orders, fills, "sv-c", WHEN)
    assert store.existing_runs(["sv-a", "sv-c", "sv-d"]) == {"sv-a", "sv-c"}
    assert store.existing_runs([]) == set()
    assert [store.has_run(r) for r in ("sv-a", "sv-b", "sv-c", "sv-d")] == [True, True, True, False]
