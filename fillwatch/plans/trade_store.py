"""The committed trade store: trades that pass every check, and the others with what holds them back.

A trade is judged anew in every run, because a later fill can complete its
order or break it.  So a run writes the whole store as a new version, with
committed and held trades in folders of their own.  One marker makes both
valid: after a stop at any point, readers see the run before, and a rerun
leaves every trade once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.functions.timeutil import window_micros
from fillwatch.operators import pricing, reconcile
from fillwatch.operators.wash_counts import partner_counts
from fillwatch.plans.store import VersionedTable
from fillwatch.schemas import (
    DROPPED_FILL_BREAK,
    FILL_COLUMNS,
    FILL_REQUIRED,
    FILL_SCHEMA,
    OFF_MARKET_PRICE_SPIKE,
    SIDES,
    VOLUME_DRIFT_MISMATCH,
    WASH_TRADE_DETECTED,
)
from fillwatch.session import written

COMMITTED, HELD = "committed", "held"
STORE_SCHEMA = T.StructType([*FILL_SCHEMA.fields, T.StructField("held_for", T.ArrayType(T.StringType())), T.StructField("outcome", T.StringType())])


def _order_findings(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per known order_id: its reconciliation breaks by distinct ``fills`` and the extremes of its positive limits.

    A fill that is off-market against any of an order's limits is so against
    the lowest or the highest, so two limits stand for all.
    """
    positive = F.when(F.col("limit_price") > 0, F.col("limit_price"))
    booked = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_quantity").alias("_least"),
        F.max("order_quantity").alias("_most"),
        F.min(positive).alias("_low_limit"),
        F.max(positive).alias("_high_limit"),
    )
    total = F.coalesce("_sum", F.lit(0))
    return booked.join(reconcile.fill_totals(fills, repeated=False), "order_id", "left").select(
        "order_id",
        F.lit(True).alias("_known"),
        (total == 0).alias("_dropped"),
        ((total != 0) & ((F.col("_least") != total) | (F.col("_most") != total))).alias("_drifted"),
        "_low_limit",
        "_high_limit",
    )


def _with_wash_partners(fills: DataFrame, window_seconds: float) -> DataFrame:
    """Distinct ``fills`` with ``_partners``, the number of opposite fills each pairs with as a wash trade."""
    width = window_micros(window_seconds)
    keys = ("trade_id", "account_id", "symbol", "execution_timestamp")
    can_pair = F.col("side").isin(*SIDES)
    for key in keys:
        can_pair = can_pair & F.col(key).isNotNull()
    can_pair = F.coalesce(can_pair, F.lit(False))
    legs = fills.where(can_pair).withColumn("us", F.unix_micros("execution_timestamp"))
    others = fills.where(~can_pair).distinct().withColumn("_partners", F.lit(0).cast("bigint"))
    return partner_counts(legs, repeated=True, _partners=(-width, width)).drop("us").unionByName(others)


def judged_trades(orders: DataFrame, fills: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10) -> DataFrame:
    """Every distinct fill with ``held_for``, the reasons that keep it out of the trade store.

    An empty list means that it may be committed.  Reasons are validation
    faults (missing_value, invalid_side, duplicate_trade_id, orphan_fill), then
    the incident types that concern the fill, each at most once.  The distinct
    fills are stored first, as several checks read them.
    """
    pricing.threshold_literal(threshold)
    rows = written(_with_wash_partners(fills.select(*FILL_COLUMNS), window_seconds), "distinct-fills")
    repeated = rows.groupBy("trade_id").count().where("count > 1 and trade_id is not null").select("trade_id", F.lit(True).alias("_repeated"))
    judged = rows.join(repeated, "trade_id", "left").join(_order_findings(orders, rows), "order_id", "left")
    missing = F.lit(False)
    for column in FILL_REQUIRED:
        missing = missing | F.col(column).isNull()
    price = F.col("execution_price")
    off_market = pricing.is_off_market(price, F.col("_low_limit"), threshold) | pricing.is_off_market(price, F.col("_high_limit"), threshold)
    reasons = [
        (missing, "missing_value"),
        (~F.col("side").isin(*SIDES), "invalid_side"),
        (F.col("_repeated"), "duplicate_trade_id"),
        (F.col("order_id").isNotNull() & F.col("_known").isNull(), "orphan_fill"),
        (F.col("_dropped"), DROPPED_FILL_BREAK),
        (F.col("_drifted"), VOLUME_DRIFT_MISMATCH),
        (F.col("_partners") > 0, WASH_TRADE_DETECTED),
        (off_market, OFF_MARKET_PRICE_SPIKE),
    ]
    held_for = F.array_compact(F.array(*[F.when(test, F.lit(reason)) for test, reason in reasons]))
    return judged.select(*FILL_COLUMNS, held_for.alias("held_for"))


class TradeStore:
    """Committed and held trades of the latest run, published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/trades", STORE_SCHEMA, "outcome")

    def commit(self, judged: DataFrame) -> None:
        """Write all of ``judged`` as one unit; readers see it only once it is complete."""
        outcome = F.when(F.size("held_for") == 0, F.lit(COMMITTED)).otherwise(F.lit(HELD))
        self.table.replace(judged.withColumn("outcome", outcome))

    def read(self) -> DataFrame:
        """Every trade of the latest run with its reasons, none for a committed one."""
        return self.table.read().drop("outcome")

    def committed(self) -> DataFrame:
        """The trade store proper, in the fill schema."""
        return self.table.read_partition(COMMITTED).select(*FILL_COLUMNS)

    def held(self) -> DataFrame:
        """Trades held back, with their reasons."""
        return self.table.read_partition(HELD).drop("outcome")
