"""Execution-quality and activity reports over orders and fills.

Each report is one or two grouped aggregates; fills are always summed per key
before any join, so a busy account or symbol only ever meets partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import seconds_between, utc_date
from fillwatch.schemas import FILL_COLUMNS


def order_fill_latency(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Seconds from placement to first and last fill, per order with fills."""
    key = ["order_id", "account_id", "symbol", "order_quantity", "order_timestamp"]
    order_rows = orders.select(*key).where(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull()).distinct()
    per_order = (
        fills.select(*FILL_COLUMNS)
        .where(F.col("order_id").isNotNull() & F.col("execution_timestamp").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("fill_count"),
            F.min("execution_timestamp").alias("first_fill_time"),
            F.max("execution_timestamp").alias("last_fill_time"),
        )
    )
    return order_rows.join(per_order, "order_id").select(
        *key,
        "fill_count",
        "first_fill_time",
        "last_fill_time",
        seconds_between(F.col("first_fill_time"), F.col("order_timestamp")).alias("first_fill_seconds"),
        seconds_between(F.col("last_fill_time"), F.col("order_timestamp")).alias("last_fill_seconds"),
    )


def order_vwap_slippage(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Volume-weighted fill price per order and its distance from the limit."""
    key = ["order_id", "account_id", "symbol", "side", "order_quantity", "limit_price"]
    order_rows = orders.select(*key).where(F.col("order_id").isNotNull()).distinct()
    per_order = (
        fills.select(*FILL_COLUMNS)
        .where(
            F.col("order_id").isNotNull()
            & (F.col("executed_quantity") > 0)
            & F.col("execution_price").isNotNull()
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("fill_count"),
            F.sum("executed_quantity").cast("bigint").alias("filled_quantity"),
            F.sum(F.col("executed_quantity").cast("decimal(20,0)") * F.col("execution_price")).alias("_notional"),
        )
    )
    vwap = F.col("_notional").cast("double") / F.col("filled_quantity").cast("double")
    limit = F.col("limit_price")
    return order_rows.join(per_order, "order_id").select(
        *key,
        "fill_count",
        "filled_quantity",
        vwap.alias("vwap"),
        F.when(limit.isNotNull() & (limit != 0), (vwap - limit.cast("double")) / limit.cast("double")).alias("slippage"),
    )


def symbol_daily_activity(fills: DataFrame) -> DataFrame:
    """Per symbol and UTC trading date: fills, accounts, shares, notional, VWAP, range."""
    rows = fills.select(*FILL_COLUMNS).where(F.col("execution_timestamp").isNotNull()).distinct()
    priced = (F.col("executed_quantity") > 0) & F.col("execution_price").isNotNull()
    qty = F.when(priced, F.col("executed_quantity"))
    price = F.when(priced, F.col("execution_price"))
    notional = F.when(priced, F.col("executed_quantity").cast("decimal(20,0)") * F.col("execution_price"))
    daily = rows.groupBy("symbol", utc_date(F.col("execution_timestamp")).alias("trade_date")).agg(
        F.count(F.lit(1)).alias("fill_count"),
        F.count_distinct("account_id").alias("account_count"),
        F.sum(qty).cast("bigint").alias("shares"),
        F.sum(notional).cast("decimal(38,2)").alias("notional"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    return daily.select(
        "symbol",
        "trade_date",
        "fill_count",
        "account_count",
        "shares",
        "notional",
        (F.col("notional").cast("double") / F.col("shares").cast("double")).alias("vwap"),
        "low",
        "high",
    )


def net_position_by_account_day(fills: DataFrame) -> DataFrame:
    """Bought, sold and net quantity per account, symbol and UTC date."""
    rows = fills.select(*FILL_COLUMNS).where(F.col("execution_timestamp").isNotNull()).distinct()
    q = F.col("executed_quantity")
    grouped = rows.groupBy("account_id", "symbol", utc_date(F.col("execution_timestamp")).alias("trade_date")).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "BUY", q)), F.lit(0)).cast("bigint").alias("bought"),
        F.coalesce(F.sum(F.when(F.col("side") == "SELL", q)), F.lit(0)).cast("bigint").alias("sold"),
        F.count(F.lit(1)).alias("fill_count"),
    )
    return grouped.select(
        "account_id", "symbol", "trade_date", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"), "fill_count"
    )


def fill_order_mismatch(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill-order pairs whose account, symbol or side disagree."""
    f = fills.select(
        "trade_id",
        "order_id",
        F.col("account_id").alias("fill_account_id"),
        F.col("symbol").alias("fill_symbol"),
        F.col("side").alias("fill_side"),
    ).where(F.col("order_id").isNotNull()).distinct()
    o = orders.select(
        "order_id",
        F.col("account_id").alias("order_account_id"),
        F.col("symbol").alias("order_symbol"),
        F.col("side").alias("order_side"),
    ).where(F.col("order_id").isNotNull()).distinct()
    differs = (
        ~F.col("fill_account_id").eqNullSafe(F.col("order_account_id"))
        | ~F.col("fill_symbol").eqNullSafe(F.col("order_symbol"))
        | ~F.col("fill_side").eqNullSafe(F.col("order_side"))
    )
    return f.join(o, "order_id").where(differs).select(
        "trade_id", "order_id", "fill_account_id", "order_account_id", "fill_symbol", "order_symbol", "fill_side", "order_side"
    )


def approx_accounts_per_symbol_day(fills: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per symbol and UTC date (HyperLogLog++)."""
    rows = fills.where(F.col("symbol").isNotNull() & F.col("execution_timestamp").isNotNull())
    return rows.groupBy("symbol", utc_date(F.col("execution_timestamp")).alias("trade_date")).agg(
        F.approx_count_distinct("account_id", relative_error).alias("accounts")
    )


def approx_top_accounts_by_fills(fills: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all fills, with their fill counts.

    Counting per account is a map-side combined aggregate whose state is one
    number per account, so the counts are exact at no extra cost; the total
    is a single scalar count.
    """
    total = fills.count()
    per_account = fills.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fill_count")
    )
    return per_account.where(F.col("fill_count") >= F.lit(total * share))


def linked_account_groups(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Accounts linked by fills booked to another account than their order's.

    An edge joins a fill's account and its order's account when they differ;
    a group is a connected component of any length.
    """
    from fillwatch.operators.graph import connected_components

    f = fills.select("order_id", F.col("account_id").alias("a")).where(
        F.col("order_id").isNotNull() & F.col("a").isNotNull()
    ).distinct()
    o = orders.select("order_id", F.col("account_id").alias("b")).where(
        F.col("order_id").isNotNull() & F.col("b").isNotNull()
    ).distinct()
    links = f.join(o, "order_id").where(F.col("a") != F.col("b"))
    pairs = links.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()
    components = connected_components(pairs)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    edge_counts = (
        pairs.join(components, pairs["src"] == components["node"])
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edge_count"))
    )
    return (
        components.join(sizes, "component")
        .join(edge_counts, "component")
        .select(F.col("node").alias("account_id"), F.col("component").alias("group_id"), "group_size", "edge_count")
    )
