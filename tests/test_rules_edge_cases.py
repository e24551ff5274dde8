"""Edge cases of each rule; every case has its own orders and account (made-up rows)."""

from __future__ import annotations

import pytest

from builders import fills, orders
from fillwatch.operators import pricing, reconcile, wash

# (case, ordered, fill quantities, status, drift, incident)
RECONCILIATION_CASES = [
    ("split", 100, [30, 70], "RECONCILED", 0, None),
    ("nofill", 100, [], "DROPPED_FILL", 100, "DROPPED_FILL_BREAK"),
    ("under", 100, [60], "QUANTITY_MISMATCH", 40, "VOLUME_DRIFT_MISMATCH"),
    ("over", 100, [80, 50], "QUANTITY_MISMATCH", -30, "VOLUME_DRIFT_MISMATCH"),
    ("reversal", 100, [100, -100], "QUANTITY_MISMATCH", 100, "DROPPED_FILL_BREAK"),
    ("zerozero", 0, [0], "RECONCILED", 0, "DROPPED_FILL_BREAK"),
    ("zeronone", 0, [], "DROPPED_FILL", 0, "DROPPED_FILL_BREAK"),
    ("nullqty", 100, [None], "DROPPED_FILL", 100, "DROPPED_FILL_BREAK"),
]


def reconciliation_inputs(spark):
    order_rows, fill_rows = [], []
    for case, ordered, quantities, *_ in RECONCILIATION_CASES:
        order_rows.append((f"O-{case}", f"A-{case}", "SYM", "BUY", ordered, 10.0, 0))
        for i, q in enumerate(quantities):
            fill_rows.append((f"T-{case}-{i}", f"O-{case}", f"A-{case}", "SYM", "BUY", q, 10.0, 1 + 20 * i))
    return orders(spark, order_rows), fills(spark, fill_rows)


def test_reconciliation_status_and_drift(spark):
    o, f = reconciliation_inputs(spark)
    got = {r["order_id"]: (r["reconciliation_status"], r["quantity_drift"]) for r in reconcile.reconciliation_status(o, f).collect()}
    for case, _, _, status, drift, _ in RECONCILIATION_CASES:
        assert got[f"O-{case}"] == (status, drift), case


def test_reconciliation_incidents(spark):
    o, f = reconciliation_inputs(spark)
    dropped = {r["order_id"] for r in reconcile.dropped_fill_incidents(o, f).collect()}
    drift = {r["order_id"] for r in reconcile.volume_drift_incidents(o, f).collect()}
    assert not dropped & drift
    for case, *_, incident in RECONCILIATION_CASES:
        key = f"O-{case}"
        assert (key in dropped) == (incident == "DROPPED_FILL_BREAK"), case
        assert (key in drift) == (incident == "VOLUME_DRIFT_MISMATCH"), case


def test_repeated_rows_count_once_and_shared_trade_ids_count_separately(spark):
    o = orders(spark, [("O1", "A", "S", "BUY", 100, 10.0, 0), ("O1", "A", "S", "BUY", 100, 10.0, 0)])
    f = fills(
        spark,
        [
            ("T1", "O1", "A", "S", "BUY", 50, 10.0, 1),
            ("T1", "O1", "A", "S", "BUY", 50, 10.0, 1),
            ("T1", "O1", "A", "S", "BUY", 50, 10.5, 1),
            ("T9", None, "A", "S", "BUY", 7, 10.0, 1),
        ],
    )
    rows = reconcile.order_fill_totals(o, f).collect()
    assert [(r["order_id"], r["total_executed_quantity"]) for r in rows] == [("O1", 100)]


# (case, window, buy times, sell times, pairs)
WASH_CASES = [
    ("sell_first", 10, [5], [0], 1),
    ("edge", 10, [0], [10], 1),
    ("one_us_out", 10, [0], [10.000001], 0),
    ("bucket_boundary", 10, [9.9], [10.1], 1),
    ("adjacent_far", 10, [1], [19], 0),
    ("many_to_many", 10, [0, 1], [2, 3, 4], 6),
    ("one_side", 10, [0, 1], [], 0),
    ("zero_window", 0, [3], [3, 4], 1),
    ("fractional", 2.5, [0], [2.5, 2.6], 1),
]


@pytest.mark.parametrize("case,window,buys,sells,expected", WASH_CASES)
def test_wash_pair_windows(spark, case, window, buys, sells, expected):
    rows = [(f"B{i}", f"OB{i}", "ACC", "SYM", "BUY", 100, 10.0, t) for i, t in enumerate(buys)]
    rows += [(f"S{i}", f"OS{i}", "ACC", "SYM", "SELL", 100, 10.0, t) for i, t in enumerate(sells)]
    f = fills(spark, rows)
    assert wash.wash_trade_pairs(f, window).count() == expected, case


def test_wash_pairs_need_one_account_symbol_and_real_sides(spark):
    f = fills(
        spark,
        [
            ("B1", "O1", "ACC", "SYM", "BUY", 100, 10.0, 0),
            ("S1", "O2", "OTHER", "SYM", "SELL", 100, 10.0, 1),
            ("S2", "O3", "ACC", "SYM2", "SELL", 100, 10.0, 1),
            ("S3", "O4", "ACC", "SYM", None, 100, 10.0, 1),
            ("S4", "O5", "ACC", "SYM", "sell", 100, 10.0, 1),
            ("S5", "NO-SUCH-ORDER", "ACC", "SYM", "SELL", 999, 99.0, 2),
        ],
    )
    pairs = wash.wash_trade_pairs(f).collect()
    assert [(p["buy_trade_id"], p["sell_trade_id"]) for p in pairs] == [("B1", "S5")]
    assert pairs[0]["duration_seconds"] == 2.0


def test_wash_incident_message_rounds_half_up(spark):
    f = fills(spark, [("B", "OB", "A", "S", "BUY", 1, 1.0, 0), ("S", "OS", "A", "S", "SELL", 1, 1.0, 2.005)])
    row = wash.wash_trade_incidents(f).first()
    assert row["violation_details"] == "Self-matching execution pattern on S within 2.01s window."
    assert (row["order_id"], row["trade_id"]) == ("OB,OS", "B,S")


# (case, limit, execution, flagged, percent text)
PRICE_CASES = [
    ("whole", 420.00, 550.00, True, "30.95"),
    ("on_threshold", 100.50, 110.55, False, None),
    ("cent_over", 100.00, 110.01, True, "10.01"),
    ("below", 100.00, 85.50, True, "14.5"),
    ("prints_10", 1000.00, 1100.01, True, "10.0"),
    ("tie", 200.00, 220.25, True, "10.13"),
    ("zero_limit", 0.00, 5.50, False, None),
    ("negative_limit", -10.00, 5.50, False, None),
]


def price_inputs(spark):
    o = orders(spark, [(f"O-{c}", f"A-{c}", "S", "BUY", 1, lim, 0) for c, lim, *_ in PRICE_CASES])
    f = fills(spark, [(f"T-{c}", f"O-{c}", f"A-{c}", "S", "BUY", 1, px, 1) for c, _, px, *_ in PRICE_CASES])
    return o, f


def test_off_market_threshold_is_exact_and_strict(spark):
    o, f = price_inputs(spark)
    got = {r["order_id"]: r["violation_details"] for r in pricing.off_market_incidents(o, f).collect()}
    for case, limit, execution, flagged, percent in PRICE_CASES:
        assert (f"O-{case}" in got) == flagged, case
        if flagged:
            assert f"deviated by {percent}% from limit" in got[f"O-{case}"], case


def test_price_deviation_nulls_and_signs(spark):
    o, f = price_inputs(spark)
    got = {r["order_id"]: r["price_deviation"] for r in pricing.price_deviation(o, f).collect()}
    assert got["O-zero_limit"] is None
    assert got["O-negative_limit"] == pytest.approx(-1.55)
    assert got["O-whole"] == pytest.approx(130 / 420)


def test_messages_print_none_for_missing_quantities(spark):
    o = orders(spark, [("O1", "A", "S", "BUY", None, 10.0, 0)])
    f = fills(spark, [])
    row = reconcile.dropped_fill_incidents(o, f).first()
    assert row["violation_details"] == "Order O1 placed for None shares but 0 fills recorded in trade ledger."


def test_invalid_parameters_are_rejected():
    for bad in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError):
            pricing.threshold_literal(bad)
        with pytest.raises(ValueError):
            from fillwatch.functions.timeutil import window_micros

            window_micros(bad)


def brute_force_sessions(order_rows, fill_rows, gap_seconds):
    """Sessions by sorting each order_id's events and cutting where times are more than the gap apart."""
    events = {}
    for o, _a, _s, _side, q, _p, t in set(order_rows):
        if o is not None and t is not None:
            events.setdefault(o, []).append((round(t * 1_000_000), True, q))
    for _tr, o, _a, _s, _side, q, _p, t in set(fill_rows):
        if o is not None and t is not None:
            events.setdefault(o, []).append((round(t * 1_000_000), False, q))
    found = set()
    for order_id, rows in events.items():
        rows.sort(key=lambda r: r[0])
        sessions, current = [], [rows[0]]
        for row in rows[1:]:
            if row[0] - current[-1][0] > gap_seconds * 1_000_000:
                sessions.append(current)
                current = []
            current.append(row)
        sessions.append(current)
        for s in sessions:
            ordered = {q for _t, is_order, q in s if is_order and q is not None}
            executed = [q for _t, is_order, q in s if not is_order and q is not None]
            order_rows_n = sum(1 for r in s if r[1])
            if order_rows_n == 0:
                status = "ORPHAN_FILLS"
            elif len(ordered) > 1:
                status = "AMBIGUOUS_ORDER"
            elif not executed:
                status = "DROPPED_FILL"
            elif len(ordered) == 0 or sum(executed) != next(iter(ordered)):
                status = "QUANTITY_MISMATCH"
            else:
                status = "RECONCILED"
            found.add((order_id, s[0][0], s[-1][0], order_rows_n, len(s) - order_rows_n, sum(executed), status))
    return found


def test_sessions_match_a_brute_force_split(spark):
    import random

    from builders import BASE

    base_micros = round(BASE.timestamp() * 1_000_000)
    gap = 3600.0
    order_rows = [
        ("EXACT", "A", "S", "BUY", 10, 1.0, 0),
        ("PLUS", "A", "S", "BUY", 10, 1.0, 0),
        ("TIES", "A", "S", "BUY", 10, 1.0, 0),
        ("TIES", "A", "S", "BUY", 10, 1.0, 0),
        ("AMBIG", "A", "S", "BUY", 10, 1.0, 0),
        ("AMBIG", "A", "S", "BUY", 20, 1.0, 10),
        ("OLD", "A", "S", "BUY", 5, 1.0, -base_micros / 1e6 - 7200),
        ("NULLT", "A", "S", "BUY", 5, 1.0, None),
        ("SPAN", "A", "S", "BUY", 3, 1.0, 0),
    ]
    fill_rows = [
        ("T1", "EXACT", "A", "S", "BUY", 10, 1.0, gap),
        ("T2", "PLUS", "A", "S", "BUY", 10, 1.0, gap + 0.000001),
        ("T3", "TIES", "A", "S", "BUY", 4, 1.0, 5),
        ("T4", "TIES", "A", "S", "BUY", 6, 1.0, 5),
        ("T4", "TIES", "A", "S", "BUY", 6, 1.0, 5),
        ("T5", "OLD", "A", "S", "BUY", 5, 1.0, -base_micros / 1e6 - 3600.5),
        ("T6", "NOORDER", "A", "S", "BUY", 5, 1.0, 1),
        ("T7", "NULLT", "A", "S", "BUY", 5, 1.0, None),
        ("T8", "SPAN", "A", "S", "BUY", 1, 1.0, 3 * gap),
        ("T9", "SPAN", "A", "S", "BUY", 1, 1.0, 3.5 * gap),
        ("T10", "SPAN", "A", "S", "BUY", None, 1.0, 4.5 * gap),
    ]
    # A busy order: many fills, some bunched inside one gap-wide bucket, some spread over days.
    rng = random.Random(11)
    order_rows.append(("BUSY", "A", "S", "SELL", 500, 1.0, 0))
    for i in range(400):
        t = rng.choice([rng.uniform(0, 50), rng.uniform(0, 5 * 86_400), 2 * 86_400 + rng.uniform(0, 3 * gap)])
        fill_rows.append((f"B{i}", "BUSY", "A", "S", "SELL", rng.randint(0, 3), 1.0, round(t, 6)))
    o, f = orders(spark, order_rows), fills(spark, fill_rows)
    got = {
        (r["order_id"], *(round(v.timestamp() * 1_000_000) for v in (r["session_start"], r["session_end"])),
         r["order_rows"], r["fill_rows"], r["executed_quantity"], r["status"])
        for r in reconcile.reconciliation_sessions(o, f.repartition(5), int(gap * 1_000_000)).collect()
    }
    expected = brute_force_sessions(order_rows, fill_rows, gap)
    expected = {(k, s + base_micros, e + base_micros, *rest) for k, s, e, *rest in expected}
    assert got == expected
    statuses = {(k, status) for k, _s, _e, _o, _f, _x, status in got}
    assert ("EXACT", "RECONCILED") in statuses and ("PLUS", "DROPPED_FILL") in statuses
    assert ("AMBIG", "AMBIGUOUS_ORDER") in statuses and ("NOORDER", "ORPHAN_FILLS") in statuses
