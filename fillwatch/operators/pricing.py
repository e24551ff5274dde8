"""Off-market price checks: fills priced far from their order's limit.

The yardstick is the parent order's limit price.  The deviation is
``|execution - limit| / limit``; a fill is off-market when it is strictly above
the threshold.  The test is made exactly in decimals
(``limit > 0 AND |execution - limit| > threshold * limit``), so a fill exactly
on the threshold is never flagged by floating-point noise, and both directions
count.

Plan shape: fills and orders are projected to the few columns the check reads
and de-duplicated on those, then joined on ``order_id`` (sort-merge or a
size-checked broadcast, chosen by the planner and revised by AQE).
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.text import two_places
from fillwatch.operators.incidents import incident_columns
from fillwatch.schemas import OFF_MARKET_PRICE_SPIKE

DEVIATION_COLUMNS = [
    "trade_id",
    "order_id",
    "account_id",
    "symbol",
    "limit_price",
    "execution_price",
    "price_deviation",
]


MAX_THRESHOLD_DIGITS = 18


def threshold_literal(threshold: float) -> Column:
    """The threshold as an exact decimal literal; negative or non-finite is rejected."""
    if threshold is None or isinstance(threshold, bool):
        raise ValueError("threshold must be a number")
    value = float(threshold)
    if not math.isfinite(value) or value < 0:
        raise ValueError(f"threshold must be finite and non-negative, got {threshold!r}")
    exact = Decimal(str(threshold))
    places = max(-exact.as_tuple().exponent, 0)
    precision = max(places, exact.adjusted() + 1 + places, 1)
    if precision > MAX_THRESHOLD_DIGITS:  # the product with a price would be rounded
        raise ValueError(f"threshold may have at most {MAX_THRESHOLD_DIGITS} digits, got {threshold!r}")
    return F.lit(exact).cast(f"decimal({precision},{places})")


def fill_order_prices(fills: DataFrame, orders: DataFrame, order_extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct combinations of a fill and an order row with equal order_id."""
    fill_side = fills.select("trade_id", "order_id", "account_id", "symbol", "execution_price").where(
        F.col("order_id").isNotNull()
    )
    order_side = orders.select("order_id", "limit_price", *order_extra).where(F.col("order_id").isNotNull())
    return fill_side.distinct().join(order_side.distinct(), "order_id", "inner")


def deviation(execution: Column, limit: Column) -> Column:
    """|execution - limit| / limit as a double; NULL for a zero limit."""
    return F.when(limit != 0, F.abs(execution - limit).cast("double") / limit.cast("double"))


def price_deviation(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Relative distance of each fill's price from its order's limit price."""
    return fill_order_prices(fills, orders).select(
        "trade_id",
        "order_id",
        "account_id",
        "symbol",
        "limit_price",
        "execution_price",
        deviation(F.col("execution_price"), F.col("limit_price")).alias("price_deviation"),
    )


def is_off_market(execution: Column, limit: Column, threshold: float) -> Column:
    return (limit > 0) & (F.abs(execution - limit) > threshold_literal(threshold) * limit)


def off_market_message(execution: Column, limit: Column) -> Column:
    percent = F.abs(execution - limit) * F.lit(100) / limit
    return F.concat(
        F.lit("Execution price ("),
        two_places(execution),
        F.lit(") deviated by "),
        two_places(percent),
        F.lit("% from limit price ("),
        two_places(limit),
        F.lit(")."),
    )


def off_market_from_prices(prices: DataFrame, threshold: float = 0.10, keep: tuple[str, ...] = ()) -> DataFrame:
    execution, limit = F.col("execution_price"), F.col("limit_price")
    return prices.where(is_off_market(execution, limit, threshold)).select(
        *incident_columns(
            incident_type=F.lit(OFF_MARKET_PRICE_SPIKE),
            severity=F.lit("HIGH"),
            account_id=F.col("account_id"),
            symbol=F.col("symbol"),
            order_id=F.col("order_id"),
            trade_id=F.col("trade_id"),
            details=off_market_message(execution, limit),
        ),
        *keep,
    )


def off_market_incidents(orders: DataFrame, fills: DataFrame, threshold: float = 0.10) -> DataFrame:
    """One HIGH incident per fill priced more than ``threshold`` from its limit.

    Repeated fills fall away after the join: then only those off the market are left to compare.
    """
    fill_side = fills.select("trade_id", "order_id", "account_id", "symbol", "execution_price").where(F.col("order_id").isNotNull())
    order_side = orders.select("order_id", "limit_price").where(F.col("order_id").isNotNull()).distinct()
    flagged = is_off_market(F.col("execution_price"), F.col("limit_price"), threshold)
    return off_market_from_prices(fill_side.join(order_side, "order_id").where(flagged).distinct(), threshold)


# Thresholds compared by the threshold-sensitivity report (fractions of the limit).
CANDIDATE_THRESHOLDS = (0.02, 0.05, 0.10, 0.20, 0.50)


def off_market_by_threshold(orders: DataFrame, fills: DataFrame, thresholds=CANDIDATE_THRESHOLDS) -> DataFrame:
    """Fills each candidate threshold would flag, split by direction, in one pass."""
    prices = fill_order_prices(fills, orders).where(F.col("limit_price") > 0)
    execution, limit = F.col("execution_price"), F.col("limit_price")
    aggs = []
    for i, t in enumerate(thresholds):
        flagged = is_off_market(execution, limit, t)
        aggs += [
            F.count(F.when(flagged, 1)).alias(f"f{i}"),
            F.count(F.when(flagged & (execution > limit), 1)).alias(f"a{i}"),
            F.count(F.when(flagged & (execution < limit), 1)).alias(f"b{i}"),
        ]
    counts = prices.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(float(t)).alias("threshold"),
                    F.col(f"f{i}").alias("flagged"),
                    F.col(f"a{i}").alias("above_limit"),
                    F.col(f"b{i}").alias("below_limit"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def off_market_direction_summary(orders: DataFrame, fills: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Per fill symbol: flagged fills above and below the limit and the worst deviation."""
    execution, limit = F.col("execution_price"), F.col("limit_price")
    flagged = fill_order_prices(fills, orders).where(is_off_market(execution, limit, threshold))
    return flagged.groupBy("symbol").agg(
        F.count(F.when(execution > limit, 1)).alias("above_count"),
        F.count(F.when(execution < limit, 1)).alias("below_count"),
        F.max(deviation(execution, limit)).alias("max_deviation"),
    )


QUANTILES = ((50, "p50"), (90, "p90"), (99, "p99"))


def price_deviation_quantiles_by_symbol(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of deviation per symbol.

    The p-th percentile is the value at rank ceil(p/100 * n) of the symbol's
    sorted deviations.  Ranks come from one distributed sort (range
    partitioning splits even the busiest symbol across tasks) plus per-partition
    offsets; no symbol is gathered into one task.
    """
    from fillwatch.operators.ordering import with_global_position

    values = price_deviation(orders, fills).where(F.col("price_deviation").isNotNull()).select(
        "symbol", F.col("price_deviation").alias("v")
    )
    ranked = with_global_position(values, [F.col("symbol").asc_nulls_first(), F.col("v").asc()], "pos")
    bounds = ranked.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    # Global position of each percentile: first_pos + ceil(q * n / 100) - 1.
    # Joining on that unique position picks the values without grouping all
    # of a symbol's rows by symbol.
    wanted = bounds.select(
        "symbol",
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("q"), F.expr(f"first_pos + (n * {q} + 99) div 100 - 1").alias("pos"))
                    for q, name in QUANTILES
                ]
            )
        ).alias("t"),
    ).select("symbol", "n", "t.q", "t.pos")
    picked = wanted.join(ranked.select("pos", "v"), "pos")
    return picked.groupBy("symbol", "n").agg(
        *[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for _, name in QUANTILES]
    )


def approx_deviation_quantiles_by_symbol(orders: DataFrame, fills: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per symbol with a bounded-memory quantile sketch.

    Rank error is at most n / accuracy; the sketch is merged from partial
    aggregates, so a busy symbol never needs all its values in one place.
    """
    values = price_deviation(orders, fills).where(F.col("price_deviation").isNotNull())
    v = F.col("price_deviation")
    return values.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
        F.percentile_approx(v, 0.99, accuracy).alias("p99"),
    )
