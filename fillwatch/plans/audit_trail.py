"""The audit trail: every order's life, event by event, as a regulator follows it.

Placement, amendments and cancellation come from the order log, executions
from the fills, and findings from the audit ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.functions.text import named_ids
from fillwatch.operators.ordering import sorted_partitions
from fillwatch.plans.store import VersionedTable
from fillwatch.schemas import PRICE

ORDER_LOG, FILL, FINDING = "1-order-log", "2-fill", "3-finding"  # named to sort in this order
TRAIL_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("event_number", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", PRICE),
        T.StructField("executed_so_far", T.LongType()),
    ]
)
TRAIL_COLUMNS = TRAIL_SCHEMA.fieldNames()


def _events(updates: DataFrame, fills: DataFrame, findings: DataFrame) -> DataFrame:
    """All three sources in one form; ``number`` holds an event's ID where IDs are numbers."""

    def event(source: str, time: str, name: Column, event_id: str, number: Column, side: Column, quantity: Column, price: Column) -> list[Column]:
        return [
            F.col("order_id"),
            F.col(time).alias("event_time"),
            F.lit(source).alias("source"),
            number.cast("bigint").alias("number"),
            F.col(event_id).cast("string").alias("event_id"),
            name.alias("event"),
            F.col("account_id"),
            F.col("symbol"),
            side.cast("string").alias("side"),
            quantity.cast("bigint").alias("quantity"),
            price.cast(PRICE).alias("price"),
        ]

    none, side = F.lit(None), F.col("side")
    logged = updates.select(event(ORDER_LOG, "update_time", F.col("update_type"), "update_id", F.col("update_id"), side, F.col("order_quantity"), F.col("limit_price")))
    executed = fills.select(event(FILL, "execution_timestamp", F.lit("FILL"), "trade_id", none, side, F.col("executed_quantity"), F.col("execution_price")))
    found = findings.withColumn("order_id", F.explode(named_ids("order_id"))).select(
        event(FINDING, "detected_at", F.col("incident_type"), "violation_id", F.col("violation_id"), none, none, none)
    )
    return logged.unionByName(executed).unionByName(found).where(F.col("order_id").isNotNull()).distinct()


def order_audit_trail(updates: DataFrame, fills: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per order and event, numbered in time, with the quantity executed so far.

    Events of one moment follow as log, fills, findings, then by ID.  Events
    without a time come last.  A finding on several orders is an event of each.
    Repeated rows count once; rows that name no order are left out.

    Plan shape: one distributed sort by order and time cuts even a very busy
    order into partitions.  Events are numbered and summed within order and
    partition, and what an order brings along from earlier partitions is added.
    Only the first order of a partition can have begun before it, so that
    table has at most one row per partition and is safe to broadcast.
    """
    tagged = sorted_partitions(
        _events(updates, fills, findings),
        [
            F.col("order_id").asc(),
            F.col("event_time").asc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("source", "number", "event_id", "quantity", "price", "account_id", "symbol", "side", "event")],
        ],
    )
    executed = F.when(F.col("source") == FILL, F.col("quantity"))
    earlier = Window.partitionBy("order_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        tagged.groupBy("order_id", "_part")
        .agg(F.count("*").alias("events"), F.sum(executed).alias("executed"))
        .select("order_id", "_part", F.sum("events").over(earlier).alias("events_before"), F.sum("executed").over(earlier).alias("executed_before"))
        .where(F.col("events_before").isNotNull())
    )
    so_far = Window.partitionBy("order_id", "_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    return (
        tagged.withColumn("_number", F.count("*").over(so_far))
        .withColumn("_executed", F.sum(executed).over(so_far))
        .join(F.broadcast(carried), ["order_id", "_part"], "left")
        .withColumn("event_number", F.col("_number") + F.coalesce("events_before", zero))
        .withColumn("executed_so_far", F.coalesce("_executed", zero) + F.coalesce("executed_before", zero))
        .select(*TRAIL_COLUMNS, "source")
    )


class AuditTrailStore:
    """The latest complete audit trail; a rewrite replaces it as one unit."""

    def __init__(self, spark: SparkSession, root: str):
        schema = T.StructType([*TRAIL_SCHEMA.fields, T.StructField("source", T.StringType())])
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/trail", schema, "source")

    def write(self, trail: DataFrame) -> None:
        """Store all of ``trail``; until it is complete, readers see the one before."""
        self.table.replace(trail)

    def read(self) -> DataFrame:
        return self.table.read().select(*TRAIL_COLUMNS)
