"""Approximate reports against their error bounds, and results worked out by hand."""

from __future__ import annotations

import pytest

from builders import at, fills, ledger, orders
from fillwatch.operators import activity, models, pricing
from fillwatch.plans import cycle, jobs, runs
from fillwatch.sources import files
from fillwatch.sources.tables import load_fills, load_parent_orders


def test_approximate_quantiles_keep_their_rank_error(spark, sf001):
    exact = pricing.price_deviation(*jobs._inputs(spark, sf001)).where("price_deviation is not null")
    values = {}
    for row in exact.select("symbol", "price_deviation").collect():
        values.setdefault(row.symbol, []).append(row.price_deviation)
    for row in jobs.approx_deviation_quantiles_by_symbol(spark, sf001).collect():
        own = values[row.symbol]
        assert row.n == len(own)
        for share, found in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below, upto = sum(v < found for v in own), sum(v <= found for v in own)
            assert below - 1 <= share * len(own) + len(own) / 10000 and upto + 1 >= share * len(own) - len(own) / 10000


def test_approximate_accounts_are_near_the_exact_number(spark):
    rows = [(f"T{i}", "O", f"A{i % 5000}", "S", "BUY", 1, 1.0, i % 60) for i in range(12000)] + [("T", "O", "A", "Q", "BUY", 1, 1.0, 0)]
    found = {r.symbol: r[2] for r in activity.approx_accounts_per_symbol_day(fills(spark, rows)).collect()}
    assert found["Q"] == 1 and abs(found["S"] - 5000) < 5000 * 0.05


def test_loaders_name_a_missing_column(spark, tmp_path):
    orders(spark, []).drop("limit_price").write.parquet(str(tmp_path / "parent_orders.parquet"))
    fills(spark, []).drop("side", "symbol").write.parquet(str(tmp_path / "fills.parquet"))
    with pytest.raises(ValueError, match="parent_orders lacks .*limit_price"):
        load_parent_orders(spark, str(tmp_path))
    with pytest.raises(ValueError, match="fills lacks .*symbol, side"):
        load_fills(spark, str(tmp_path))


def test_slippage_of_a_split_order(spark):
    order_rows = orders(spark, [("O1", "A", "S", "BUY", 40, 10.00, 0)])
    fill_rows = fills(spark, [("T1", "O1", "A", "S", "BUY", 30, 10.00, 1), ("T2", "O1", "A", "S", "BUY", 10, 12.00, 2)])
    found = activity.order_vwap_slippage(order_rows, fill_rows).first().asDict()
    assert 10.5 in found.values() and any(isinstance(v, float) and abs(v - 0.05) < 1e-12 for v in found.values())


def test_recheck_lists_counts_that_differ(spark):
    order_rows = orders(spark, [("O1", "A", "S", "BUY", 5, 10.00, 0), ("O2", "A", "S", "BUY", 5, 10.00, 0)])
    fresh = {r.order_id: r for r in cycle.surveillance_incidents(order_rows, fills(spark, [])).collect()}
    stored = [(1, *fresh["O1"], at(1), "r"), (1, *fresh["O1"], at(1), "r"), (2, *fresh["O1"], at(1), "r"), (3, *fresh["O1"][:4], "gone", *fresh["O1"][5:], at(1), "r")]
    found = runs.ledger_recheck(ledger(spark, stored), order_rows, fills(spark, []), "r", at(0).date()).collect()
    assert {(r.order_id, r.stored_count, r.recomputed_count) for r in found} == {("O1", 2, 1), ("O2", 0, 1), ("gone", 1, 0)}


def test_the_loser_of_a_race_stays_outside(spark, tmp_path, monkeypatch):
    for name in ("first", "second"):
        files.write_text(spark, str(tmp_path / name / "part"), name)
    assert files.rename(spark, str(tmp_path / "first"), str(tmp_path / "target"))
    assert not files.rename(spark, str(tmp_path / "second"), str(tmp_path / "target"))
    assert files.list_names(spark, str(tmp_path / "target")) == [n for n in files.list_names(spark, str(tmp_path / "target")) if "second" not in n]


def test_risk_model_learns_from_how_orders_were_routed(spark):
    """Made-up orders: those sent to one venue are mostly left unfilled, whoever places them."""
    from fillwatch.schemas import ORDER_UPDATE_SCHEMA

    order_rows, fill_rows, log = [], [], []
    for i in range(600):
        placed = (i % 10) * 86_400 + i
        order_rows.append((f"O{i}", f"A{i % 7}", f"S{i % 3}", "BUY", 100, 10.0, placed))
        venue = "DARK" if i % 11 < 4 else "LIT"
        log.append((i, f"O{i}", "NEW", at(placed), f"A{i % 7}", f"S{i % 3}", "BUY", 100, None, venue, "LIMIT", None, "SMART"))
        if venue == "LIT" or i % 5 == 0:
            fill_rows.append((f"T{i}", f"O{i}", f"A{i % 7}", f"S{i % 3}", "BUY", 100, 10.0, placed + 1))
    inputs = orders(spark, order_rows), fills(spark, fill_rows)
    _, blind = models.dropped_fill_risk_model(*inputs)
    _, seeing = models.dropped_fill_risk_model(*inputs, spark.createDataFrame(log, ORDER_UPDATE_SCHEMA))
    assert seeing > 0.9 > 0.65 > blind
