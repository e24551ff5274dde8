"""Cross-account wash pairs within linked groups, against brute force.

All accounts, orders and fills here are made up for the test.
"""

from __future__ import annotations

import random

from builders import fills, orders
from fillwatch.operators import activity, wash


def brute_groups(order_rows, fill_rows):
    """Union-find over links between a fill's account and its order's account."""
    owner = {o: a for o, a, *_ in order_rows if o is not None and a is not None}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, order, account, *_ in fill_rows:
        other = owner.get(order)
        if account is not None and other is not None and other != account:
            parent[find(account)] = find(other)
    return {a: find(a) for a in list(parent)}


def brute_pairs(order_rows, fill_rows, window_us):
    group = brute_groups(order_rows, fill_rows)
    legs = {
        (t, o, a, s, side, round(secs * 1_000_000))
        for t, o, a, s, side, _, _, secs in fill_rows
        if a in group and s is not None and secs is not None and side in ("BUY", "SELL")
    }
    return {
        (b[2], s[2], b[0], s[0])
        for b in legs
        for s in legs
        if b[4] == "BUY"
        and s[4] == "SELL"
        and b[2] != s[2]
        and group[b[2]] == group[s[2]]
        and b[3] == s[3]
        and abs(b[5] - s[5]) <= window_us
    }


def linked_pairs(spark, order_rows, fill_rows, window_seconds):
    o, f = orders(spark, order_rows), fills(spark, fill_rows)
    pairs = wash.linked_account_wash_pairs(f, activity.linked_account_groups(o, f), window_seconds)
    return pairs


def test_linked_accounts_pair_across_the_group_only(spark):
    order_rows = [
        ("O1", "A1", "X", "BUY", 10, 100.0, 0),
        ("O2", "A3", "X", "SELL", 10, 100.0, 0),
        ("O4", "A4", "X", "SELL", 10, 100.0, 0),
    ]
    fill_rows = [
        # Links: A2 fills an order of A1 and one of A3, so A1, A2 and A3 form one group.
        ("L1", "O1", "A2", "Y", "BUY", 1, 100.0, 9000),
        ("L2", "O2", "A2", "Y", "BUY", 1, 100.0, 9500),
        ("T1", "O1", "A1", "X", "BUY", 5, 100.0, 0),
        ("T2", "O2", "A3", "X", "SELL", 5, 100.0, 5),
        ("T2", "O2", "A3", "X", "SELL", 5, 100.0, 5),
        ("T3", "O4", "A4", "X", "SELL", 5, 100.0, 3),
        ("T4", "O1", "A1", "X", "SELL", 5, 100.0, 2),
        ("T5", "O1", "A2", "X", "SELL", 5, 100.0, 10),
        ("T6", "O1", "A2", "X", "SELL", 5, 100.0, 10.000001),
        ("T7", "O1", "A1", "X", "BUY", 5, 100.0, 500),
        ("T7", "O1", "A2", "X", "SELL", 5, 100.0, 500),
        ("T8", "O1", "A1", None, "BUY", 5, 100.0, 5),
        ("T9", "O2", "A3", "X", "sell", 5, 100.0, 5),
    ]
    result = linked_pairs(spark, order_rows, fill_rows, 10.0)
    assert result.columns == wash.LINKED_PAIR_COLUMNS
    rows = result.collect()
    got = {(r["buy_account_id"], r["sell_account_id"], r["buy_trade_id"], r["sell_trade_id"]) for r in rows}
    assert got == {("A1", "A3", "T1", "T2"), ("A1", "A2", "T1", "T5"), ("A1", "A2", "T7", "T7")}
    assert len(rows) == len(got)
    assert got == brute_pairs(order_rows, fill_rows, 10_000_000)
    by_trades = {(r["buy_trade_id"], r["sell_trade_id"]): r for r in rows}
    assert by_trades[("T1", "T5")]["duration_seconds"] == 10.0
    t1_t2 = by_trades[("T1", "T2")]
    assert (t1_t2["sell_time"] - t1_t2["buy_time"]).total_seconds() == t1_t2["duration_seconds"] == 5.0
    assert len({r["group_id"] for r in rows}) == 1


def test_random_links_and_fills_equal_brute_force(spark):
    rng = random.Random(5)
    accounts = [f"A{i}" for i in range(8)]
    order_rows = [(f"O{i}", rng.choice(accounts), "X", "BUY", 10, 100.0, 0) for i in range(20)]
    fill_rows = []
    for i in range(240):
        order = f"O{rng.randrange(22)}"
        account = rng.choice(accounts + [None])
        side = rng.choice(["BUY", "SELL", "SELL", None])
        fill_rows.append((f"T{i}", order, account, rng.choice(["X", "Y"]), side, 1, 100.0, rng.random() * 120))
    fill_rows.append(fill_rows[3])
    for window in (0.0, 2.5):
        got = {
            (r["buy_account_id"], r["sell_account_id"], r["buy_trade_id"], r["sell_trade_id"])
            for r in linked_pairs(spark, order_rows, fill_rows, window).collect()
        }
        assert got == brute_pairs(order_rows, fill_rows, round(window * 1_000_000))
        assert got or window == 0.0
