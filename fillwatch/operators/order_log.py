"""Checks against the order desk's log: the terms an order carried, and when.

The log (``order_updates``) says how each order was placed, amended and
cancelled.  It turns "is this fill within its order?" into a question about
time: which quantity and limit were in force when the fill executed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import MICROS_PER_MINUTE
from fillwatch.operators.ordering import with_global_position
from fillwatch.operators.pricing import is_off_market, threshold_literal
from fillwatch.schemas import FILL_COLUMNS

TERMS_TYPES = ("NEW", "AMEND")
CANCEL = "CANCEL"


def _log_events(updates: DataFrame) -> DataFrame:
    """Updates that took effect, with the terms they set (NULL for a cancellation)."""
    moment = (F.unix_micros("update_time").alias("at"), F.col("update_id"))
    terms = F.struct(*moment, "order_quantity", "limit_price")
    return updates.where(F.col("update_time").isNotNull() & F.col("update_type").isin(*TERMS_TYPES, CANCEL)).select(
        "order_id",
        moment[0],
        F.struct(*moment, (F.col("update_type") == CANCEL).alias("cancelled")).alias("update"),
        F.when(F.col("update_type").isin(*TERMS_TYPES), terms).alias("terms"),
    )


def fills_outside_order_terms(updates: DataFrame, fills: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Fills that break the order terms in force when they executed.

    A breach is NOT_PLACED (no terms yet), AFTER_CANCEL (the last update is a
    cancellation), OVERFILLED (the order's executed total exceeds its quantity)
    or OFF_LIMIT (more than ``threshold`` from the limit, decided exactly).
    What happened in the fill's own microsecond counts as before it.  Fills
    without a time, and fills of orders that the log does not know, are not
    judged.  Updates that share time and ``update_id`` are taken by their terms.

    Plan shape (as-of join by running maximum): updates and fills are one
    stream of events per order.  Running values are taken within each minute of
    an order, and what earlier minutes bring along is added from a table of one
    row per order and minute, so an order with very many fills is spread over
    as many tasks as it has busy minutes.
    """
    threshold_literal(threshold)
    log = _log_events(updates)
    executed = fills.select(*FILL_COLUMNS).where(F.col("execution_timestamp").isNotNull() & F.col("order_id").isNotNull()).distinct()
    events = executed.withColumn("at", F.unix_micros("execution_timestamp")).unionByName(log, allowMissingColumns=True)
    events = events.withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE))

    in_order = Window.partitionBy("order_id").orderBy("minute")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    minutes = (
        events.groupBy("order_id", "minute")
        .agg(F.max("update").alias("update"), F.max("terms").alias("terms"), F.sum("executed_quantity").alias("executed"))
        .select(
            "order_id",
            "minute",
            F.max("update").over(earlier).alias("update_before"),
            F.max("terms").over(earlier).alias("terms_before"),
            F.sum("executed").over(earlier).alias("executed_before"),
            F.max("update").over(whole).isNotNull().alias("logged"),
        )
        .where("logged")
    )
    so_far = Window.partitionBy("order_id", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        *FILL_COLUMNS,
        "minute",
        F.max("update").over(so_far).alias("update"),
        F.max("terms").over(so_far).alias("terms"),
        F.sum("executed_quantity").over(so_far).alias("executed"),
    )
    zero = F.lit(0)
    judged = (
        running.where(F.col("execution_timestamp").isNotNull())
        .join(minutes, ["order_id", "minute"])
        .withColumn("update", F.coalesce("update", "update_before"))
        .withColumn("terms", F.coalesce("terms", "terms_before"))
        .select(
            *FILL_COLUMNS,
            F.col("terms.order_quantity").alias("terms_quantity"),
            F.col("terms.limit_price").alias("terms_limit"),
            (F.coalesce("executed", zero) + F.coalesce("executed_before", zero)).cast("bigint").alias("executed_so_far"),
            F.col("terms").isNull().alias("_unplaced"),
            F.coalesce("update.cancelled", F.lit(False)).alias("_cancelled"),
        )
    )
    breaches = F.array_compact(
        F.array(
            F.when(F.col("_unplaced"), F.lit("NOT_PLACED")),
            F.when(F.col("_cancelled"), F.lit("AFTER_CANCEL")),
            F.when(F.col("executed_so_far") > F.col("terms_quantity"), F.lit("OVERFILLED")),
            F.when(is_off_market(F.col("execution_price"), F.col("terms_limit"), threshold), F.lit("OFF_LIMIT")),
        )
    )
    return judged.withColumn("breaches", breaches).where(F.size("breaches") > 0).drop("_unplaced", "_cancelled")


def order_amendment_history(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct terms (quantity and limit) of every amended order, in the order they first applied.

    Terms come from the log's NEW and AMEND rows and from the parent orders.
    Their first time is the log's where it has one, else the order table's.
    Terms that an order returns to keep their first place; orders with one set
    of terms are left out.  Versions are read off positions in one distributed
    sort, so an order amended without end is never one task's work.
    """
    logged = updates.where(F.col("update_type").isin(*TERMS_TYPES)).select(
        "order_id", "order_quantity", "limit_price", F.col("update_time").alias("logged_at"), F.lit(None).cast("timestamp").alias("placed_at"), F.lit(False).alias("in_parent_orders")
    )
    booked = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_quantity", "limit_price", F.lit(None).cast("timestamp").alias("logged_at"), F.col("order_timestamp").alias("placed_at"), F.lit(True).alias("in_parent_orders")
    )
    terms = (
        logged.unionByName(booked)
        .groupBy("order_id", "order_quantity", "limit_price")
        .agg(F.coalesce(F.min("logged_at"), F.min("placed_at")).alias("first_time"), F.max("in_parent_orders").alias("in_parent_orders"))
    )
    amended = terms.groupBy("order_id").count().where("count > 1").select("order_id")
    placed = with_global_position(
        terms.join(amended, "order_id", "left_semi"),
        [F.col("order_id").asc(), F.col("first_time").asc_nulls_last(), F.col("order_quantity").asc_nulls_first(), F.col("limit_price").asc_nulls_first()],
        "position",
    )
    first = placed.groupBy("order_id").agg(F.min("position").alias("first_position"))
    return placed.join(first, "order_id").select(
        "order_id",
        (F.col("position") - F.col("first_position") + 1).alias("version"),
        "first_time",
        "order_quantity",
        "limit_price",
        "in_parent_orders",
    )
