"""Compliance cases, the order audit trail and front running: brute force, busy orders and restarts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from builders import at, fills, ledger, orders
from conftest import data_root, rows_of_spark
from fillwatch.operators.front_running import _round_trips, front_running_alerts
from fillwatch.plans import audit_trail, cases, jobs
from fillwatch.schemas import ORDER_UPDATE_SCHEMA
from fillwatch.sources import files
from fillwatch.sources.tables import load_audit_ledger


def finding(number, order_id, trade_id, kind="WASH_TRADE_DETECTED", account="A", seconds=0):
    return (number, kind, "HIGH", account, "S", order_id, trade_id, "made up for the test", at(seconds), "run")


def joined_by_hand(findings):
    """Cases by merging name sets one finding at a time."""
    groups = []
    for row in findings:
        names = {(0, p) for p in (row.order_id or "").split(",")} | {(1, p) for p in (row.trade_id or "").split(",")}
        names = {n for n in names if n[1] not in ("", "None")}
        if names:
            merged, apart = (names, [row]), []
            for group in groups:
                if group[0] & merged[0]:
                    merged = (merged[0] | group[0], merged[1] + group[1])
                else:
                    apart.append(group)
            groups = [*apart, merged]
    return groups


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cases_equal_merged_name_sets(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    stored = load_audit_ledger(spark, tables_dir).dropDuplicates(["violation_id"]).collect()
    current = jobs.surveillance_incidents(spark, tables_dir).collect()
    expected = set()
    for names, rows in joined_by_hand(stored + current):
        seen = [r.detected_at for r in rows if "detected_at" in r]
        expected.add((
            min(names)[1], len(seen), len(rows) - len(seen), sum(kind == 0 for kind, _ in names),
            tuple(sorted({r.incident_type for r in rows} - {None})), tuple(sorted({r.account_id for r in rows} - {None})),
            min(seen, default=None),
        ))
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in jobs.compliance_cases(spark, tables_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_cases_join_through_other_findings_and_ignore_missing_names(spark):
    rows = [
        finding(1, "o3,None", "t1,t2", seconds=9),
        finding(2, None, "t2,t3", account=None),
        finding(3, "o1", None, seconds=5),
        finding(4, "o1,o3", ""),
        finding(5, "None,", None),
        finding(6, None, "o9"),
        finding(7, "o9", None),
    ]
    stored = ledger(spark, rows + rows[:3])
    nothing = stored.where("false")
    found = cases.compliance_cases(cases.findings_by_case(stored, nothing)).collect()
    assert sorted((r.case_id, r.ledger_count, r.current_count, r.order_count, r.account_ids) for r in found) == [
        ("o1", 4, 0, 2, ["A"]), ("o9", 1, 0, 0, ["A"]), ("o9", 1, 0, 1, ["A"]),
    ]
    assert cases.compliance_cases(cases.findings_by_case(nothing, nothing)).count() == 0


def test_busy_order_keeps_its_sequence_across_partitions(spark, tmp_path, monkeypatch):
    executed = fills(spark, [(f"t{i:04d}", "busy", "A", "S", "BUY", i % 7, 100, i // 3) for i in range(3000)] + [("t", None, "A", "S", "BUY", 1, 100, 1)])
    updates = spark.createDataFrame([(1, "busy", "NEW", at(-1), "A", "S", "BUY", 9000, None, None, None, None, None)], ORDER_UPDATE_SCHEMA)
    findings = ledger(spark, [finding(10, "busy,quiet,busy", None, seconds=5000), finding(9, "busy", None, seconds=5000)])
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        trail = audit_trail.order_audit_trail(updates.union(updates), executed.union(executed), findings)
        store = audit_trail.AuditTrailStore(spark, str(tmp_path))
        with monkeypatch.context() as patched:
            patched.setattr(files, "write_text", lambda *_: (_ for _ in ()).throw(OSError("stopped before the marker")))
            with pytest.raises(OSError):
                store.write(trail)
        assert store.read().count() == 0
        store.write(trail)
        store.write(trail)
        by_order = defaultdict(list)
        for row in store.read().orderBy("order_id", "event_number").collect():
            by_order[row.order_id].append((row.event_number, row.event_id, row.executed_so_far))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    total, expected = 0, [(1, "1", 0)]
    for i in range(3000):
        total += i % 7
        expected.append((i + 2, f"t{i:04d}", total))
    assert by_order == {"busy": [*expected, (3002, "9", total), (3003, "10", total)], "quiet": [(1, "10", 0)]}


def test_front_running_bounds_and_exact_gain(spark):
    large = orders(spark, [("big", "A", "S", "BUY", 5000, 100, 0), ("small", "A", "S", "BUY", 4999, 100, 0)])
    rows = [
        # Exactly at both bounds: counts.
        ("a1", "x", "edge", "S", "BUY", 10, 100, -600), ("a2", "x", "edge", "S", "SELL", 10, 101, 600),
        # One microsecond outside, and at the very moment of the order: does not count.
        ("b1", "x", "early", "S", "BUY", 10, 100, -600.000001), ("b2", "x", "early", "S", "SELL", 10, 101, 1),
        ("c1", "x", "same", "S", "BUY", 10, 100, 0), ("c2", "x", "same", "S", "SELL", 10, 101, 1),
        # Equal averages are no gain; a gain of a fraction of a cent is one.
        ("d1", "x", "even", "S", "BUY", 3, 100, -5), ("d2", "x", "even", "S", "SELL", 7, 100, 5),
        ("e1", "x", "tiny", "S", "BUY", 3_000_000, 100, -300), ("e2", "x", "tiny", "S", "SELL", 2_999_999, 100, 5),
        ("e3", "x", "tiny", "S", "SELL", 1, "100.01", 300),
        ("f1", "x", "A", "S", "BUY", 10, 100, -5), ("f2", "x", "A", "S", "SELL", 10, 101, 5),
        ("g1", "x", None, "S", "BUY", 10, 100, -5), ("g2", "x", None, "S", "SELL", 10, None, 5),
    ]
    executed = fills(spark, rows)
    found = front_running_alerts(large.union(large), executed.union(executed)).collect()
    assert sorted((r.order_id, r.trader_id, r.ahead_quantity, r.back_quantity) for r in found) == [
        ("big", "edge", 10, 10), ("big", "tiny", 3_000_000, 3_000_000),
    ]
    gains = {r.trader_id: r.gain_per_share for r in found}
    assert gains["edge"] == 1.0 and gains["tiny"] == pytest.approx(0.01 / 3_000_000)
    assert front_running_alerts(large, executed, window_seconds=0).count() == 0


def test_front_running_of_a_busy_symbol_equals_every_pair(spark):
    placed = [(f"o{i}", f"T{i % 5}", "S", ("BUY", "SELL")[i % 2], 6000, 100, i * 97.3) for i in range(40)]
    traded = [(f"t{i}", "x", f"T{i * 7 % 11}", "S", ("BUY", "SELL")[i * i % 3 % 2], 1 + i % 9, 100 + i * 31 % 17, i * 2.9) for i in range(1500)]
    expected = set()
    for order, account, _, side, _, _, when in placed:
        sums = defaultdict(lambda: [0, 0, 0, 0])
        for _, _, trader, _, fill_side, quantity, px, time in traded:
            gap = round((time - when) * 1e6)
            ahead = fill_side == side
            if trader != account and (-600_000_000 <= gap < 0 if ahead else 0 < gap <= 600_000_000):
                sums[trader][0 if ahead else 1] += quantity
                sums[trader][2 if ahead else 3] += quantity * px
        for trader, (ahead, back, first, second) in sums.items():
            gain = (second * ahead - first * back) * (1 if side == "BUY" else -1)
            if ahead and back and gain > 0:
                expected.add((order, trader, ahead, back))
    found = front_running_alerts(orders(spark, placed), fills(spark, traded))
    assert expected and set(rows_of_spark(found.select("order_id", "trader_id", F.col("ahead_quantity"), "back_quantity"))) == expected


def test_front_running_looks_only_at_traders_who_trade_both_ways(spark):
    """Whoever only buys near a large order never meets it; two windows apart is still near enough."""
    rows = [(f"T{i}", "O", f"BUYER{i}", "S", "BUY", 1, 10, i) for i in range(50)]
    rows += [("N1", "O", "NEAR", "S", "BUY", 1, 10, 0), ("N2", "O", "NEAR", "S", "BUY", 1, 10, 1), ("N3", "O", "NEAR", "S", "SELL", 1, 11, 20)]
    rows += [("F1", "O", "FAR", "S", "SELL", 1, 10, 0), ("F2", "O", "FAR", "S", "BUY", 1, 11, 20.000001), ("X1", "O", "FAR", "X", "BUY", 1, 11, 5)]
    kept = _round_trips(fills(spark, [*rows, *rows]), 10_000_000)
    assert sorted(row.trader_id for row in kept.collect()) == ["NEAR"] * 3
