"""Spoofing: an order that was never meant to trade, withdrawn once the other side has traded.

The pattern is an unfilled order cancelled right after its account traded the
same symbol on the opposite side: the order moved the price for that trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import window_micros
from fillwatch.schemas import SIDES


def unfilled_cancelled_orders(updates: DataFrame, fills: DataFrame) -> DataFrame:
    """Placed orders with a cancellation and no executed quantity, with both times.

    An order cancelled several times counts as cancelled at the first.
    """
    placed = (
        updates.where(
            (F.col("update_type") == "NEW")
            & F.col("account_id").isNotNull()
            & F.col("symbol").isNotNull()
            & F.col("update_time").isNotNull()
            & F.col("side").isin(*SIDES)
        )
        .select("order_id", "account_id", "symbol", F.col("side").alias("order_side"), "order_quantity", F.col("update_time").alias("placed_at"))
        .distinct()
    )
    cancelled = (
        updates.where((F.col("update_type") == "CANCEL") & F.col("update_time").isNotNull())
        .groupBy("order_id")
        .agg(F.min("update_time").alias("cancelled_at"))
    )
    executed = fills.where(F.col("order_id").isNotNull() & (F.col("executed_quantity") != 0)).select("order_id")
    return placed.join(cancelled, "order_id").join(executed, "order_id", "left_anti")


def spoofing_alerts(updates: DataFrame, fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """One row per unfilled, cancelled order and opposite fill of its account just before the cancellation.

    The fill lies between placement and cancellation and at most
    ``window_seconds`` before the latter, all bounds inclusive in exact
    microseconds.

    Plan shape (interval join): whatever an order's lifetime, the stretch that
    counts is at most one window long, so an order needs two time buckets of
    that width and a fill one.  The join on account, symbol, side and bucket
    compares a busy account's orders only with its fills of the same seconds.
    """
    window = window_micros(window_seconds)
    width = F.lit(max(window, 1))
    last_bucket = F.floor(F.unix_micros("cancelled_at") / width)
    opposite = F.when(F.col("order_side") == "BUY", F.lit("SELL")).otherwise(F.lit("BUY"))
    orders = unfilled_cancelled_orders(updates, fills).select(
        "*", opposite.alias("side"), F.explode(F.array(last_bucket - 1, last_bucket)).alias("bucket")
    )
    trades = (
        fills.where(F.col("side").isin(*SIDES) & (F.col("executed_quantity") > 0))
        .select("account_id", "symbol", "side", "trade_id", "executed_quantity", "execution_timestamp")
        .distinct()
        .withColumn("bucket", F.floor(F.unix_micros("execution_timestamp") / width))
    )
    executed, cancelled = F.unix_micros("execution_timestamp"), F.unix_micros("cancelled_at")
    near = (executed >= F.unix_micros("placed_at")) & (executed <= cancelled) & (executed >= cancelled - F.lit(window))
    return orders.join(trades, ["account_id", "symbol", "side", "bucket"]).where(near).select(
        "order_id", "account_id", "symbol", "order_side", "order_quantity", "placed_at", "cancelled_at",
        "trade_id", "executed_quantity", "execution_timestamp",
    )
