"""Reports that bring the order desk's log together with the booked orders and their fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import seconds_between
from fillwatch.operators.order_log import CANCEL, TERMS_TYPES
from fillwatch.operators.ordering import with_global_position
from fillwatch.schemas import FILL_COLUMNS

COMPARED = ("account_id", "symbol", "side", "order_quantity", "limit_price")


def _differing_columns(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, place`` for each of :data:`COMPARED` in which a booked order has a value that the log never gave it."""

    def values(rows: DataFrame, logged: bool) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(COMPARED)])
        return rows.select("order_id", F.inline(cells)).where("value is not null").withColumn("logged", F.lit(logged))

    both = values(updates.where(F.col("update_type").isin(*TERMS_TYPES)), True).unionByName(values(orders, False))
    known = both.groupBy("order_id", "place", "value").agg(F.max("logged").alias("logged"))
    return known.groupBy("order_id", "place").agg(F.min("logged").alias("all"), F.max("logged").alias("any")).where("any and not all").select("order_id", "place")


def order_source_reconciliation(updates: DataFrame, orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Orders that the log or the order table lacks, or that the two record differently.

    Orders known only from their fills are checked as well.  ``differing``
    names the columns in which a booked order has a value that none of the
    log's terms has, while the log has some value there.  Every source is
    reduced to a row or two per order before they meet.
    """
    no, none = F.lit(False), F.lit(0).cast("bigint")

    def facts(rows: DataFrame, **given) -> DataFrame:
        blank = {"in_log": no, "in_orders": no, "place": F.lit(None).cast("int"), "fill_count": none, "executed": none}
        return rows.where("order_id is not null").select("order_id", *[column.alias(name) for name, column in (blank | given).items()])

    executed = fills.select(*FILL_COLUMNS).distinct()
    every = (
        facts(updates, in_log=F.lit(True))
        .unionByName(facts(orders, in_orders=F.lit(True)))
        .unionByName(facts(executed, fill_count=F.lit(1).cast("bigint"), executed=F.coalesce("executed_quantity", none)))
        .unionByName(facts(_differing_columns(updates, orders), place=F.col("place")))
    )
    per_order = every.groupBy("order_id").agg(
        F.max("in_log").alias("in_log"),
        F.max("in_orders").alias("in_orders"),
        F.array_compact(F.array(*[F.max(F.when(F.col("place") == i, F.lit(c))) for i, c in enumerate(COMPARED)])).alias("differing"),
        F.sum("fill_count").alias("fill_count"),
        F.sum("executed").alias("executed_quantity"),
    )
    return per_order.where(~F.col("in_log") | ~F.col("in_orders") | (F.size("differing") > 0))


def _exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group, the mean of the middle two for an even number, from one distributed sort."""
    ranked = with_global_position(values.select(*keys, value), [*[F.col(k).asc_nulls_first() for k in keys], F.col(value).asc()], "position")
    groups = ranked.groupBy(*keys).agg(F.min("position").alias("first"), F.count("*").alias("rows"))
    middle = F.array(F.expr("first + (rows - 1) div 2"), F.expr("first + rows div 2"))
    picked = groups.select(*keys, F.explode(middle).alias("position")).join(ranked.select("position", value), "position")
    return picked.groupBy(*keys).agg(F.avg(value).alias(value))


def venue_execution_quality(updates: DataFrame, fills: DataFrame) -> DataFrame:
    """How completely, how fast and at what price orders were executed, per venue and order type.

    Orders are the log's distinct NEW rows.  Fills are added up per order
    first: the price improvement of all fills of an order against its one limit
    needs only their quantity and value.  Medians are exact and come from one
    distributed sort, as a venue may hold most of all orders.
    """
    group = ["venue", "order_type"]
    bought = F.col("executed_quantity") > 0
    priced = bought & F.col("execution_price").isNotNull()
    per_order = fills.select(*FILL_COLUMNS).where("order_id is not null").distinct().groupBy("order_id").agg(
        F.sum("executed_quantity").alias("executed"),
        F.min(F.when(bought, F.col("execution_timestamp"))).alias("first_fill"),
        F.sum(F.when(priced, F.col("executed_quantity"))).alias("priced"),
        F.sum(F.when(priced, F.col("executed_quantity").cast("decimal(20,0)") * F.col("execution_price"))).alias("value"),
    )
    cancelled = updates.where(F.col("update_type") == CANCEL).select("order_id", F.lit(1).alias("cancelled")).distinct()
    limit = F.col("limit_price").cast("double")
    sign = F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1)
    saved = F.when(F.col("limit_price") > 0, sign * (F.col("priced") - F.col("value").cast("double") / limit))
    placed = (
        updates.where(F.col("update_type") == "NEW").distinct()
        .join(per_order, "order_id", "left")
        .join(cancelled, "order_id", "left")
        .select(*group, "order_quantity", "executed", "cancelled", "priced", saved.alias("saved"),
                seconds_between(F.col("first_fill"), F.col("update_time")).alias("median_fill_seconds"))
    )

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    counts = placed.groupBy(*group).agg(
        F.count("*").alias("order_count"),
        total("order_quantity").alias("ordered_quantity"),
        total("executed").alias("executed_quantity"),
        F.count(F.when(F.coalesce("executed", F.lit(0)) == 0, 1)).alias("unfilled_count"),
        F.count("cancelled").alias("cancelled_count"),
        (F.sum("saved") / F.sum(F.when(F.col("saved").isNotNull(), F.col("priced")))).alias("price_improvement"),
    )
    medians = _exact_medians(placed.where("median_fill_seconds is not null"), group, "median_fill_seconds")
    medians = medians.select(*[F.col(c).alias(f"of_{c}") for c in group], "median_fill_seconds")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group]
    return counts.join(medians, same, "left").select(
        *group, "order_count", "ordered_quantity", "executed_quantity", "unfilled_count", "cancelled_count", "median_fill_seconds", "price_improvement")
