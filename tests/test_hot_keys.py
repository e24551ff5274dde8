"""One account, symbol and order holding a third of all fills.

The hot rows are made up for the test.  Broadcasts are off and adaptive
execution may split any join partition above a few bytes, so the shuffled
plans a large cluster would run are the ones checked against plain Python.
The wash join's time buckets already spread the hot account over many keys.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from builders import counted, fills, orders
from fillwatch.operators import pricing, reconcile, wash
from fillwatch.operators.ordering import with_global_position
from pyspark.sql import functions as F

HOT_FILLS = 900
COLD_FILLS = 1800

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    saved = {key: spark.conf.get(key, None) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def hot_rows():
    """(trade, order, account, symbol, side, qty, price, seconds): a third on one key."""
    rng = random.Random(11)
    rows = []
    for i in range(HOT_FILLS):
        side = "BUY" if rng.random() < 0.5 else "SELL"
        rows.append((f"H{i}", "O_HOT", "HOT", "X", side, rng.randint(1, 9), 95 + rng.random() * 10, i * 0.7))
    for i in range(COLD_FILLS):
        acct, sym = f"A{i % 40}", f"S{i % 7}"
        side = ("BUY", "SELL")[rng.randint(0, 1)]
        rows.append((f"C{i}", f"O{i % 300}", acct, sym, side, rng.randint(1, 9), 80 + rng.random() * 40, rng.random() * 900))
    rows.append(rows[0])
    return rows


def as_prices(rows):
    return [(*r[:6], round(r[6], 2), r[7]) for r in rows]


def test_wash_pairs_of_a_hot_account_equal_brute_force(skewed):
    rows = as_prices(hot_rows())
    got = wash.wash_trade_pairs(fills(skewed, rows).repartition(6), 10.0).select("buy_trade_id", "sell_trade_id")
    got = sorted(tuple(r) for r in got.collect())

    groups = defaultdict(list)
    for trade, _, acct, sym, side, _, _, secs in set(rows):
        groups[(acct, sym)].append((trade, side, round(secs * 1_000_000)))
    expected = sorted(
        (b, s)
        for legs in groups.values()
        for b, b_side, b_us in legs
        for s, s_side, s_us in legs
        if b_side == "BUY" and s_side == "SELL" and abs(b_us - s_us) <= 10_000_000
    )
    assert len(expected) > HOT_FILLS
    assert got == expected


def test_hot_order_totals_and_off_market_fills_equal_brute_force(skewed):
    rows = as_prices(hot_rows())
    order_rows = [("O_HOT", "HOT", "X", "BUY", 5000, 100.0, 0)] + [
        (f"O{i}", f"A{i % 40}", f"S{i % 7}", "BUY", 50, 100.0, 0) for i in range(300)
    ]
    o, f = orders(skewed, order_rows), fills(skewed, rows).repartition(6)

    totals = {r["order_id"]: r["total_executed_quantity"] for r in reconcile.reconciliation_status(o, f).collect()}
    expected = defaultdict(int)
    for _, order, _, _, _, qty, _, _ in set(rows):
        expected[order] += qty
    assert totals == {oid: expected.get(oid, 0) for oid, *_ in order_rows}

    off = sorted(r["trade_id"] for r in pricing.off_market_incidents(o, f, 0.10).collect())
    limit = Decimal("100.00")
    expected_off = sorted(
        t for t, _, _, _, _, _, px, _ in set(rows) if abs(Decimal(str(px)).quantize(Decimal("0.01")) - limit) > limit / 10
    )
    assert off == expected_off


def test_numbering_where_a_third_of_rows_share_one_sort_key(skewed):
    df = skewed.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias("key"),
        F.col("id"),
    )
    numbered = with_global_position(df.repartition(7), [F.col("key").asc()], "n", start=101)
    got = numbered.orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(101, 3101))
    keys = [r["key"] for r in got]
    assert keys == sorted(keys)
    assert sorted(r["id"] for r in got) == list(range(3000))


def test_numbering_works_out_its_input_once(skewed):
    seen = skewed.sparkContext.accumulator(0)
    numbered = with_global_position(counted(skewed.range(0, 500, 1, 4), seen), [F.col("id").desc()], "n")
    assert [r.n for r in numbered.orderBy(F.col("id").desc()).collect()] == list(range(1, 501))
    assert seen.value == 500


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


def test_fills_travel_once_to_the_price_join(skewed):
    """One shuffle for either side of the join, and another that finds the distinct orders."""
    o, f = orders(skewed, [("O1", "A", "S", "BUY", 5, 100.0, 0)]), fills(skewed, as_prices(hot_rows()))
    assert shuffles(pricing.off_market_incidents(o, f)) == 3


def test_fills_travel_once_to_the_wash_join(skewed):
    assert shuffles(wash.wash_trade_incidents(fills(skewed, as_prices(hot_rows())))) == 2


def test_a_wash_pair_is_found_once_wherever_buckets_end(skewed):
    rows = [(f"{side}{i}", "O", "A", "S", side, 1, 10, i * 2.5) for i in range(100) for side in ("BUY", "SELL")]
    found = wash.wash_trade_pairs(fills(skewed, [*rows, *rows]), 10.0).select("buy_trade_id", "sell_trade_id").collect()
    assert sorted(map(tuple, found)) == sorted((f"BUY{i}", f"SELL{j}") for i in range(100) for j in range(100) if abs(i - j) <= 4)
