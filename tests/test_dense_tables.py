"""Jobs on crowded tables: few orders and accounts, many events in the same microsecond.

The rows are random and made up for the test.  They crowd so much that every
bound, tie and repeat of the rules occurs; the reference SQL decides.
"""

from __future__ import annotations

import random

import pytest

from builders import fills, orders, price, at
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from fillwatch.operators.incidents import select_incidents
from fillwatch.plans import cycle, jobs, revisions
from fillwatch.reference_sql import reference_sql
from fillwatch.schemas import INCIDENT_COLUMNS, ORDER_UPDATE_SCHEMA

ACCOUNTS, SYMBOLS, SIDES = ["A1", "A1", "A1", "a2", None], ["XY", "XY", "Z", None], ["BUY", "SELL", "BUY", "SELL", "buy", None]
ORDER_IDS = ["hot"] * 6 + [f"o{i}" for i in range(12)]


def moments(rng):
    """Seconds around a minute's edge, on a coarse grid, so that times tie."""
    return None if rng.random() < 0.03 else rng.choice([0, 10, 10.000001, 29, 30, 40, 50, 90, 3600]) + rng.randrange(3)


def random_fills(spark, rng, count, first=0):
    rows = [
        (f"t{first + rng.randrange(count)}", rng.choice([*ORDER_IDS, "orphan", None]), rng.choice(ACCOUNTS), rng.choice(SYMBOLS), rng.choice(SIDES),
         rng.choice([0, 5, 10, -10, None]), rng.choice([90, 100, 110, 110.01, None]), moments(rng))
        for _ in range(count)
    ]
    return fills(spark, rows + rows[:10])


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("crowded")
    order_rows = [
        (o, rng.choice(ACCOUNTS), rng.choice(SYMBOLS), rng.choice(SIDES), rng.choice([10, 20, None]), rng.choice([100, 0, -1, None]), moments(rng))
        for o in ORDER_IDS
    ]
    updates = []
    for i in range(500):
        kind, t = rng.choice(["NEW", "AMEND", "CANCEL", "CANCEL", "new"]), moments(rng)
        terms = (None, None) if kind == "CANCEL" else (rng.choice([10, 20, 500, None]), price(rng.choice([100, 50, 0, None])))
        updates.append((i, rng.choice(ORDER_IDS + [f"idle{n}" for n in range(30)]), kind, None if t is None else at(t),
                        rng.choice(ACCOUNTS), rng.choice(SYMBOLS), rng.choice(SIDES), *terms, None, None, None, None))
    orders(spark, order_rows + order_rows[:3]).write.parquet(f"{folder}/parent_orders.parquet")
    random_fills(spark, rng, 300).write.parquet(f"{folder}/fills.parquet")
    spark.createDataFrame(updates + updates[:20], ORDER_UPDATE_SCHEMA).write.parquet(f"{folder}/order_updates.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["fills_outside_order_terms", "order_amendment_history", "spoofing_alerts", "committed_trade_store", "order_source_reconciliation"])
def test_crowded_tables_match_reference_sql(spark, crowded, name):
    found = rows_of_spark(getattr(jobs, name)(spark, crowded))
    assert len(found) > 5
    assert_same_rows(found, rows_of_duck(duck(crowded), reference_sql(name)), name)


def full_difference(orders_df, before, after):
    """The revisions as two full cycles give them."""
    old, new = (rows_of_spark(select_incidents(cycle.surveillance_incidents(orders_df, f))) for f in (before, after))
    return {row: (old[row], new[row]) for row in old.keys() | new.keys() if old[row] != new[row]}


def test_revisions_equal_two_full_cycles_on_crowded_tables(spark, crowded):
    order_rows, stored = jobs._inputs(spark, crowded)
    latest = random_fills(spark, random.Random(6), 60, first=250).orderBy("trade_id", "order_id", "execution_timestamp").collect()
    corrections = spark.createDataFrame(list({r.trade_id: r for r in latest}.values()), stored.schema)
    found = revisions.revised_incidents(order_rows, stored, corrections).collect()
    after = stored.join(corrections.select("trade_id"), "trade_id", "left_anti").select(stored.columns).unionByName(corrections)
    expected = full_difference(order_rows, stored, after)
    assert {tuple(r[c] for c in INCIDENT_COLUMNS): (r.count_before, r.count_after) for r in found} == expected
    assert len(found) == len(expected) > 20
    assert {r.revision for r in found if r.count_after > r.count_before} == {"RAISED"}
    assert {r.revision for r in found if r.count_after < r.count_before} == {"CLEARED"}
