"""Front running: another account trades just ahead of a large order and back at a gain right after it.

Whoever knows of a large order before it reaches the market buys first and
sells into the price that the order makes, or the other way round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fillwatch.functions.timeutil import window_micros
from fillwatch.schemas import FILL_COLUMNS, SIDES
from fillwatch.session import work_dir

LARGE_ORDER_COLUMNS = ["order_id", "account_id", "symbol", "side", "order_quantity", "order_timestamp"]
SLICES_PER_WINDOW = 10


def _opposite(side: str) -> Column:
    return F.when(F.col(side) == "BUY", F.lit("SELL")).otherwise(F.lit("BUY"))


def _round_trips(fills: DataFrame, window: int) -> DataFrame:
    """Fills whose trader also traded the other side of the symbol at most two windows away.

    Only these can be ahead of an order, or back after it, for a trader who is
    both.  All fills of a trader in a symbol come together, so repeated rows
    fall away without another shuffle.
    """
    counted = (
        F.col("side").isin(*SIDES)
        & (F.col("executed_quantity") > 0)
        & F.col("execution_price").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("symbol").isNotNull()
        & F.col("execution_timestamp").isNotNull()
    )
    at = F.unix_micros("execution_timestamp")
    cents = (F.col("execution_price") * 100).cast("decimal(17,0)")
    single = fills.select(*FILL_COLUMNS).where(counted).repartition("symbol", "account_id").distinct().select(
        "symbol",
        F.col("side").alias("traded_side"),
        F.col("account_id").alias("trader_id"),
        at.alias("at"),
        F.col("executed_quantity").alias("quantity"),
        (cents * F.col("executed_quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("cents"),
    )
    trader = Window.partitionBy("symbol", "trader_id")
    so_far, from_now = (trader.orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow) for by in (F.asc("at"), F.desc("at")))

    def other_side(nearest: Callable[[Column], Column], span: WindowSpec) -> Column:
        bought, sold = (nearest(F.when(F.col("traded_side") == side, F.col("at"))).over(span) for side in ("BUY", "SELL"))
        return F.when(F.col("traded_side") == "BUY", sold).otherwise(bought)

    near = single.select("*", other_side(F.max, so_far).alias("_before"), other_side(F.min, from_now).alias("_after"))
    return near.where((F.col("at") - F.col("_before") <= 2 * window) | (F.col("_after") - F.col("at") <= 2 * window)).drop("_before", "_after")


def _trades(fills: DataFrame, window: int, width: int) -> DataFrame:
    """Fills single and summed up per trader and time slice, told apart by ``whole``.

    The fills that matter are few; they are stored, for they are read twice.
    """
    path = work_dir(fills.sparkSession, "round-trips")
    _round_trips(fills, window).write.parquet(path)
    single = fills.sparkSession.read.parquet(path).select(
        "*", F.floor(F.col("at") / F.lit(width)).alias("slice"), F.lit(False).alias("whole")
    )
    summed = single.groupBy("symbol", "traded_side", "trader_id", "slice").agg(
        F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents")
    )
    return single.unionByName(summed.withColumn("whole", F.lit(True)), allowMissingColumns=True)


def _watched_slices(orders: DataFrame, large_quantity: int, window: int, width: int) -> DataFrame:
    """Large orders, once per time slice that the window before or after them touches."""
    large = orders.where(F.col("side").isin(*SIDES) & (F.col("order_quantity") >= large_quantity)).select(*LARGE_ORDER_COLUMNS)
    placed = F.unix_micros("order_timestamp")
    spans = F.array(
        F.struct(F.lit(True).alias("ahead"), F.col("side").alias("traded_side"), (placed - window).alias("first"), (placed - 1).alias("last")),
        F.struct(F.lit(False).alias("ahead"), _opposite("side").alias("traded_side"), (placed + 1).alias("first"), (placed + window).alias("last")),
    )
    slices = F.sequence(F.floor(F.col("first") / F.lit(width)), F.floor(F.col("last") / F.lit(width)))
    return (
        large.dropna()
        .distinct()
        .select("*", F.inline(spans))
        .where(F.col("first") <= F.col("last"))
        .withColumn("slice", F.explode(slices))
        .withColumn("whole", (F.col("slice") * width >= F.col("first")) & ((F.col("slice") + 1) * width - 1 <= F.col("last")))
    )


def front_running_alerts(orders: DataFrame, fills: DataFrame, large_quantity: int = 5000, window_seconds: float = 600.0) -> DataFrame:
    """One row per large order and other account that traded ahead of it and back after it at a gain.

    Ahead are the trader's fills on the order's side in the ``window_seconds``
    before its placement, back those on the other side in as long after it;
    fills of the very microsecond are neither.  ``gain_per_share`` is the
    average price of the sells minus that of the buys, weighted by quantity.
    Whether it is above zero is decided in whole numbers.  Repeated rows count
    once; rows without a value that the rule needs take no part.

    Plan shape (interval join over sums): only fills of traders who trade both
    ways within two windows are kept, so that orders do not meet everyone who
    happened to trade near them.  These are summed up per trader and
    tenth of a window before they meet an order.  An order reads these sums,
    and single fills only in the slices that its window cuts, so a busy symbol
    costs a few rows per trader instead of every fill of every window.
    """
    window = window_micros(window_seconds)
    width = max(window // SLICES_PER_WINDOW, 1)
    seen = _watched_slices(orders, large_quantity, window, width).join(
        _trades(fills, window, width), ["symbol", "traded_side", "slice", "whole"]
    ).where((F.col("trader_id") != F.col("account_id")) & (F.col("whole") | F.col("at").between(F.col("first"), F.col("last"))))

    def total(value: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(value)))

    bought, ahead = F.col("traded_side") == "BUY", F.col("ahead")
    sums = seen.groupBy(*LARGE_ORDER_COLUMNS, "trader_id").agg(
        total("quantity", ahead).alias("ahead_quantity"),
        total("quantity", ~ahead).alias("back_quantity"),
        total("quantity", bought).cast("decimal(19,0)").alias("_bought"),
        total("quantity", ~bought).cast("decimal(19,0)").alias("_sold"),
        total("cents", bought).alias("_paid"),
        total("cents", ~bought).alias("_earned"),
    )
    # Average prices as whole cents and a remainder: no product of them exceeds 38 digits.
    averages = sums.where("ahead_quantity is not null and back_quantity is not null").select(
        "*",
        F.expr("_earned div _sold - _paid div _bought").alias("_whole"),
        (F.col("_earned") % F.col("_sold")).cast("decimal(19,0)").alias("_sold_rest"),
        (F.col("_paid") % F.col("_bought")).cast("decimal(19,0)").alias("_bought_rest"),
    )
    rest_gains = F.col("_sold_rest") * F.col("_bought") > F.col("_bought_rest") * F.col("_sold")
    rest = F.col("_sold_rest").cast("double") / F.col("_sold").cast("double") - F.col("_bought_rest").cast("double") / F.col("_bought").cast("double")
    return averages.where((F.col("_whole") > 0) | ((F.col("_whole") == 0) & rest_gains)).select(
        *LARGE_ORDER_COLUMNS, "trader_id", "ahead_quantity", "back_quantity", ((F.col("_whole") + rest) / 100).alias("gain_per_share")
    )
