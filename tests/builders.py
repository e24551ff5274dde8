"""Small made-up orders and fills for tests (invented rows, not real trading data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fillwatch.schemas import FEED_SCHEMA, FILL_SCHEMA, LEDGER_SCHEMA, ORDER_SCHEMA

BASE = dt.datetime(2026, 8, 14, 9, 30, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(microseconds=round(seconds * 1_000_000))


def price(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def orders(spark, rows):
    """rows: (order_id, account, symbol, side, quantity, limit, seconds)."""
    data = [
        (o, a, s, side, q, price(p), None if t is None else at(t)) for (o, a, s, side, q, p, t) in rows
    ]
    return spark.createDataFrame(data, ORDER_SCHEMA)


def fills(spark, rows):
    """rows: (trade_id, order_id, account, symbol, side, quantity, price, seconds)."""
    data = [
        (tr, o, a, s, side, q, price(p), None if t is None else at(t)) for (tr, o, a, s, side, q, p, t) in rows
    ]
    return spark.createDataFrame(data, FILL_SCHEMA)


def feed(spark, rows):
    """rows: (msg_seq, received seconds, trade, order, account, symbol, side, qty text, price text, time text)."""
    data = [(m, at(r), *rest) for (m, r, *rest) in rows]
    return spark.createDataFrame(data, FEED_SCHEMA)


def ledger(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def demo_orders_and_fills(spark):
    """The demo scenario: ten clean orders and five planted anomalies (made up)."""
    accounts = ["ACC_1001", "ACC_1002", "ACC_1003"]
    symbols = ["AAPL", "MSFT", "GS", "NVDA", "TSLA"]
    order_rows, fill_rows = [], []
    for i in range(10):
        t = 15 + 15 * i
        oid, tid = f"ORD_{1000 + i}", f"TRD_{1000 + i}"
        acct, sym, side = accounts[i % 3], symbols[i % 5], ("BUY", "SELL")[i % 2]
        qty, px = (100, 200, 500, 1000)[i % 4], 150 + 30 * i
        order_rows.append((oid, acct, sym, side, qty, px, t))
        fill_rows.append((tid, oid, acct, sym, side, qty, px, t))
    order_rows += [
        ("ORD_9901", "ACC_1001", "GS", "BUY", 500, 410.00, 300),
        ("ORD_9902", "ACC_1002", "AAPL", "SELL", 1000, 220.00, 360),
        ("ORD_9903_B", "ACC_BAD_ACTOR", "NVDA", "BUY", 2000, 120.00, 600),
        ("ORD_9903_S", "ACC_BAD_ACTOR", "NVDA", "SELL", 2000, 120.00, 602),
        ("ORD_9904", "ACC_1003", "MSFT", "BUY", 100, 420.00, 720),
    ]
    fill_rows += [
        ("TRD_9902", "ORD_9902", "ACC_1002", "AAPL", "SELL", 600, 220.00, 361),
        ("TRD_9903_B", "ORD_9903_B", "ACC_BAD_ACTOR", "NVDA", "BUY", 2000, 120.00, 600),
        ("TRD_9903_S", "ORD_9903_S", "ACC_BAD_ACTOR", "NVDA", "SELL", 2000, 120.00, 602),
        ("TRD_9904", "ORD_9904", "ACC_1003", "MSFT", "BUY", 100, 550.00, 721),
    ]
    return orders(spark, order_rows), fills(spark, fill_rows)


def counted(df, seen):
    """``df``, adding up in ``seen`` how many rows are worked out."""

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)
