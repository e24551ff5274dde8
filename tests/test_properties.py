"""Generated inputs: the bucketed join equals a brute-force pairing, and laws hold."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import fills, orders
from fillwatch.operators import reconcile, wash

fill_rows = st.lists(
    st.tuples(
        st.sampled_from(["A1", "A2"]),
        st.sampled_from(["X", "Y"]),
        st.sampled_from(["BUY", "SELL", "buy", None]),
        st.integers(min_value=0, max_value=40_000_000),
    ),
    min_size=0,
    max_size=25,
)


def brute_pairs(rows, window_us):
    out = set()
    for i, (a1, s1, side1, t1) in enumerate(rows):
        for j, (a2, s2, side2, t2) in enumerate(rows):
            if side1 == "BUY" and side2 == "SELL" and a1 == a2 and s1 == s2 and i != j and abs(t1 - t2) <= window_us:
                out.add((f"T{i}", f"T{j}"))
    return out


def as_fills(spark, rows):
    return fills(spark, [(f"T{i}", f"O{i}", a, s, side, 1, 1.0, t / 1e6) for i, (a, s, side, t) in enumerate(rows)])


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=fill_rows, window=st.sampled_from([0.0, 0.5, 2.5, 10.0]))
def test_bucketed_join_equals_brute_force(spark, rows, window):
    got = {(r["buy_trade_id"], r["sell_trade_id"]) for r in wash.wash_trade_pairs(as_fills(spark, rows), window).collect()}
    assert got == brute_pairs(rows, int(window * 1_000_000))


@SETTINGS
@given(rows=fill_rows)
def test_a_wider_window_never_loses_a_pair(spark, rows):
    f = as_fills(spark, rows)
    narrow = {tuple(r) for r in wash.wash_trade_pairs(f, 1.0).select("buy_trade_id", "sell_trade_id").collect()}
    wide = {tuple(r) for r in wash.wash_trade_pairs(f, 5.0).select("buy_trade_id", "sell_trade_id").collect()}
    assert narrow <= wide


@SETTINGS
@given(
    quantities=st.lists(
        st.tuples(st.integers(min_value=-5, max_value=5), st.lists(st.integers(min_value=-5, max_value=5), max_size=3)),
        max_size=12,
    )
)
def test_dropped_and_drift_are_disjoint_and_repartitioning_changes_nothing(spark, quantities):
    o = orders(spark, [(f"O{i}", "A", "S", "BUY", q, 1.0, 0) for i, (q, _) in enumerate(quantities)])
    f = fills(
        spark,
        [(f"T{i}-{j}", f"O{i}", "A", "S", "BUY", q, 1.0, 0) for i, (_, qs) in enumerate(quantities) for j, q in enumerate(qs)],
    )
    dropped = {r["order_id"] for r in reconcile.dropped_fill_incidents(o, f).collect()}
    drift = {r["order_id"] for r in reconcile.volume_drift_incidents(o, f).collect()}
    assert not dropped & drift
    base = sorted(tuple(r) for r in reconcile.reconciliation_status(o, f).collect())
    shuffled = sorted(tuple(r) for r in reconcile.reconciliation_status(o.repartition(3), f.repartition(5)).collect())
    assert base == shuffled
