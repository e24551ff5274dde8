"""Counted wash pairs and episodes against listed pairs and brute force; all fills are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from builders import at, fills

from fillwatch.operators import wash, wash_counts


def busy_account(seed: int = 5):
    """One account with most fills, ties in time, repeated rows, and trade ids reported on both sides or at several times."""
    rng, rows = random.Random(seed), []
    for i in range(400):
        account = "BUSY" if rng.random() < 0.8 else rng.choice(["A", "B", None])
        trade = f"T{rng.randrange(300):03d}"
        side = rng.choice(["BUY", "SELL", "BUY", "SELL", "buy", None])
        rows.append((trade, f"O{rng.randrange(3)}", account, rng.choice(["S", "S", "R"]), side, 1, 1.0, rng.choice([rng.randrange(900), rng.random() * 900])))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def made(spark):
    frame = fills(spark, busy_account()).cache()
    return frame, wash.wash_trade_pairs(frame, 10.0).collect()


def brute_episodes(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for p in pairs:
        parent[find((p.account_id, p.symbol, p.buy_trade_id))] = find((p.account_id, p.symbol, p.sell_trade_id))
    episodes = defaultdict(list)
    for p in pairs:
        episodes[find((p.account_id, p.symbol, p.buy_trade_id))].append(p)
    result = set()
    for (account, symbol, _), own in episodes.items():
        trades = {t for p in own for t in (p.buy_trade_id, p.sell_trade_id)}
        times = [t for p in own for t in (p.buy_time, p.sell_time)]
        result.add((account, symbol, min(trades), len(trades), len({(p.buy_trade_id, p.sell_trade_id) for p in own}), min(times), max(times)))
    return result


def test_counts_per_account_equal_the_listed_pairs(made):
    frame, pairs = made
    expected = Counter((p.account_id, p.symbol) for p in pairs)
    rows = wash_counts.wash_pair_counts(frame, 10.0).collect()
    assert {(r.account_id, r.symbol): r.pair_count for r in rows} == expected
    for r in rows:
        own = [p for p in pairs if (p.account_id, p.symbol) == (r.account_id, r.symbol)]
        assert (r.buy_trades, r.sell_trades) == (len({p.buy_trade_id for p in own}), len({p.sell_trade_id for p in own}))


def test_counts_per_window_equal_the_listed_pairs(made):
    frame, _ = made
    rows = wash_counts.wash_pairs_by_window(frame, [0, 2.5, 10, 60]).collect()
    assert {r.window_seconds: r.pair_count for r in rows} == {w: wash.wash_trade_pairs(frame, w).count() for w in (0, 2.5, 10, 60)}


def test_each_pair_counts_on_one_date(made):
    frame, pairs = made
    (day,) = wash_counts.wash_pair_daily_counts(frame, 10.0).collect()
    assert (day.pair_count, day.account_count, day.symbol_count) == (
        len(pairs), len({p.account_id for p in pairs}), len({(p.account_id, p.symbol) for p in pairs}))


@pytest.mark.parametrize("window", [10.0, 1.0])
def test_episodes_equal_a_brute_force_graph(made, window):
    frame, _ = made
    rows = [tuple(r) for r in wash_counts.wash_episodes(frame, window).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_episodes(wash.wash_trade_pairs(frame, window).collect())


def test_a_chain_of_pairs_is_one_episode(spark):
    chain = [("T3", "BUY", 0), ("T1", "SELL", 8), ("T2", "BUY", 17), ("T4", "SELL", 27), ("T5", "BUY", 38), ("T6", "BUY", 5)]
    frame = fills(spark, [(t, "O", "A", "S", side, 1, 1.0, s) for t, side, s in chain])
    (row,) = wash_counts.wash_episodes(frame).collect()
    # T3-T1, T6-T1, T1-T2 and T2-T4 are at most 10 s apart; T5 is 11 s after T4.
    assert (row.account_id, row.symbol, row.episode_id, row.trade_count, row.pair_count) == ("A", "S", "T1", 5, 4)
    assert (row.first_time.timestamp(), row.last_time.timestamp()) == (at(0).timestamp(), at(27).timestamp())


def test_no_fills_give_no_pairs(spark):
    none = fills(spark, [])
    assert wash_counts.wash_episodes(none).count() == wash_counts.top_wash_accounts(none).count() == 0
    assert {r.pair_count for r in wash_counts.wash_pairs_by_window(none).collect()} == {0}
