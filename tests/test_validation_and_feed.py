"""Validation checks and fill-feed parsing on made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import at, feed, fills, orders
from fillwatch.operators import validate
from fillwatch.schemas import FILL_REQUIRED
from fillwatch.sources import feed as feed_ops
from fillwatch.sources.tables import load_fills


def test_validation_checks_find_planted_faults(spark):
    o = orders(
        spark,
        [
            ("O1", None, "S", "buy", 10, 1.0, 0),
            ("O2", "A", "S", "HOLD", 10, 1.0, None),
            ("O3", "A", "S", None, 10, 1.0, 0),
            ("O3", "A", "S", None, 10, 1.0, 0),
            ("O4", "A", "S", "BUY", 10, 1.0, 0),
            ("O4", "A", "S", "BUY", 20, 1.0, 0),
        ],
    )
    f = fills(
        spark,
        [
            ("T1", "O1", "A", "S", "BUY", 1, 1.0, 0),
            ("T2", "NOPE", "A", "S", " SELL", 1, 1.0, 0),
            ("T2", "NOPE", "A", "S", " SELL", 1, 1.0, 0),
            ("T3", None, "A", "S", "SELL", 1, 1.0, 0),
        ],
    )
    missing = {tuple(r) for r in validate.missing_required_values(o, f).collect()}
    assert missing == {
        ("parent_orders", "O1", "account_id"),
        ("parent_orders", "O2", "order_timestamp"),
        ("fills", "T3", "order_id"),
    }
    sides = {tuple(r) for r in validate.invalid_side_values(o, f).collect()}
    assert sides == {("parent_orders", "O1", "buy"), ("parent_orders", "O2", "HOLD"), ("fills", "T2", " SELL")}
    dups = {tuple(r) for r in validate.duplicate_keys(o, "order_id").collect()}
    assert dups == {("O3", 2, 1), ("O4", 2, 2)}
    orphans = [r["trade_id"] for r in validate.orphan_fills(o, f).collect()]
    assert orphans == ["T2"]

    # The combined findings table reads each input once but must say exactly what the separate checks say.
    findings = {tuple(r) for r in validate.validation_findings(o, f).collect()}
    expected = {(t, k, "missing_required", c) for t, k, c in missing}
    expected |= {(t, k, "invalid_side", s) for t, k, s in sides}
    expected |= {
        ("parent_orders", "O3", "duplicate_key", "2 rows, 1 distinct"),
        ("parent_orders", "O4", "duplicate_key", "2 rows, 2 distinct"),
        ("fills", "T2", "duplicate_key", "2 rows, 1 distinct"),
        ("fills", "T2", "orphan", "NOPE"),
    }
    assert findings == expected


def test_row_checks_drop_clean_rows_in_the_scan(spark, sf0001):
    odd = [("T1", "O1", "A", "S", "BUY", 1, 1, 0), ("T2", "O1", "", "S", None, 1, 1, 0), (None, None, "A", "S", "", 1, 1, 0), ("T3", "O1", "A", "S", "buy", 1, 1, None)]
    found = validate.row_findings(fills(spark, odd * 2), "fills", "trade_id", FILL_REQUIRED).collect()
    assert sorted((r.record_id or "", r.check_name, r.detail) for r in found) == [
        ("", "invalid_side", ""),
        ("", "missing_required", "order_id"),
        ("", "missing_required", "trade_id"),
        ("T3", "invalid_side", "buy"),
        ("T3", "missing_required", "execution_timestamp"),
    ]
    stored = validate.row_findings(load_fills(spark, sf0001), "fills", "trade_id", FILL_REQUIRED)
    pushed = stored._jdf.queryExecution().executedPlan().toString().partition("PushedFilters: ")[2]
    assert "IsNull(trade_id)" in pushed


def test_feed_messages_are_typed_or_quarantined_with_reasons(spark):
    # Made-up gateway messages, several deliberately malformed.
    raw = feed(
        spark,
        [
            (1, 1, "TRF1", "O1", "A", "S", "BUY", " 100 ", "12.345", "2026-03-02 14:33:54.1"),
            (1, 1, "TRF1", "O1", "A", "S", "BUY", " 100 ", "12.345", "2026-03-02 14:33:54.1"),
            (2, 2, "TRF2", "O1", "A", "S", None, "-5", "7", "2026-03-02T14:33:54.123456Z"),
            (3, 3, "TRF3", "", "A", "S", "buy", "1e3", "12,50", "2026-02-30 10:00:00"),
            (4, 4, "TRF4", "O1", None, "S", "SELL", "99999999999999999999", "NaN", "2026-03-02 14:33:54.1234567"),
        ],
    )
    valid = {r["msg_seq"]: r for r in feed_ops.load_fill_feed(raw).collect()}
    assert sorted(valid) == [1, 2]
    assert valid[1]["executed_quantity"] == 100
    assert valid[1]["execution_price"] == Decimal("12.35")
    assert valid[1]["execution_timestamp"].astimezone(dt.timezone.utc) == dt.datetime(
        2026, 3, 2, 14, 33, 54, 100000, tzinfo=dt.timezone.utc
    )
    assert valid[2]["execution_timestamp"].astimezone(dt.timezone.utc).microsecond == 123456
    bad = {r["msg_seq"]: r["reasons"] for r in feed_ops.fill_feed_quarantine(raw).collect()}
    assert bad == {
        3: ["missing_field", "bad_side", "bad_quantity", "bad_price", "bad_timestamp"],
        4: ["missing_field", "bad_quantity", "bad_price", "bad_timestamp"],
    }


def test_new_trades_take_the_lowest_message_and_never_touch_stored_fills(spark):
    stored = fills(spark, [("TRD1", "O1", "A", "S", "BUY", 10, 1.0, 0)])
    raw = feed(
        spark,
        [
            (5, 5, "TRF9", "O1", "A", "S", "BUY", "3", "1.50", "2026-03-02 14:00:00"),
            (4, 6, "TRF9", "O1", "A", "S", "BUY", "2", "1.40", "2026-03-02 14:00:00"),
            (6, 7, "TRD1", "O1", "A", "S", "BUY", "11", "1.00", "2026-03-02 14:00:00"),
        ],
    )
    valid = feed_ops.load_fill_feed(raw)
    new = [tuple(r)[:6] for r in feed_ops.new_trades(valid, stored).collect()]
    assert new == [("TRF9", "O1", "A", "S", "BUY", 2)]
    conflicts = [(r["msg_seq"], r["stored_rows"]) for r in feed_ops.fill_feed_conflicts(valid, stored).collect()]
    assert conflicts == [(6, 1)]
    merged = {r["trade_id"]: r["executed_quantity"] for r in feed_ops.merge_corrections(stored, valid).collect()}
    assert merged == {"TRD1": 11, "TRF9": 3}
    twice = feed_ops.merge_corrections(feed_ops.merge_corrections(stored, valid), valid)
    assert {r["trade_id"]: r["executed_quantity"] for r in twice.collect()} == merged


def test_sequence_gaps_across_partitions(spark):
    from fillwatch.operators.sequence import sequence_gaps

    seqs = [1, 2, 3, 7, 8, 20, 21, 22, 23, 40] + list(range(41, 200)) + [205]
    rows = [(s, s, "T", "O", "A", "S", "BUY", "1", "1.00", "2026-03-02 14:00:00") for s in seqs]
    raw = feed(spark, rows).repartition(7)
    gaps = sorted((r["first_missing"], r["last_missing"], r["missing_count"]) for r in sequence_gaps(raw, "msg_seq", "received_at").collect())
    assert gaps == [(4, 6, 3), (9, 19, 11), (24, 39, 16), (200, 204, 5)]
