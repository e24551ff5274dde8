"""What late and corrected fills change: incidents they clear and incidents they raise.

Two full surveillance cycles, before and after the corrections, would give the
answer at the price of checking every order twice.  Most of both is equal.
Only these incidents can differ:

* reconciliation and price incidents of orders that a changed trade belongs
  to, before or after its correction;
* wash pairs in which a changed trade takes part, so within one window of it.

The cycle therefore runs over these orders and stretches of time alone, once
with the old and once with the new fills.  What it finds there and did not
change is equal on both sides and falls away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import window_micros
from fillwatch.operators import pricing
from fillwatch.operators.incidents import select_incidents
from fillwatch.operators.wash import wash_trade_incidents
from fillwatch.plans.cycle import order_incidents
from fillwatch.schemas import FILL_COLUMNS, INCIDENT_COLUMNS
from fillwatch.session import work_dir
from fillwatch.sources import feed as feed_ops

RAISED, CLEARED = "RAISED", "CLEARED"


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def changed_trades(fills: DataFrame, corrections: DataFrame) -> DataFrame:
    """Old and new rows of every trade that ``corrections`` change; ``is_new`` tells them apart.

    ``corrections`` holds one row per trade, which replaces all stored rows of
    its trade_id.  A trade that is stored just so already is no change.
    """
    values = FILL_COLUMNS[1:]
    old = fills.select(*FILL_COLUMNS).join(corrections.select("trade_id"), "trade_id", "left_semi").distinct()
    compared = old.join(corrections.select("trade_id", F.struct(*values).alias("new")), "trade_id")
    same = F.struct(*values).eqNullSafe(F.col("new"))
    settled = compared.groupBy("trade_id").agg(F.count("*").alias("stored"), F.max(same).alias("same")).where("stored = 1 and same")

    def rows(side: DataFrame, is_new: bool) -> DataFrame:
        return side.join(settled, "trade_id", "left_anti").select(*FILL_COLUMNS, F.lit(is_new).alias("is_new"))

    return rows(old, False).unionByName(rows(corrections, True))


def _after(fills: DataFrame, changes: DataFrame) -> DataFrame:
    """``fills`` with the old rows of changed trades replaced by the new ones."""
    kept = fills.join(changes.select("trade_id"), "trade_id", "left_anti")
    return kept.select(*FILL_COLUMNS).unionByName(changes.where("is_new").select(*FILL_COLUMNS))


def revised_incidents(
    orders: DataFrame, fills: DataFrame, corrections: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10
) -> DataFrame:
    """Incidents whose number differs once each row of ``corrections`` replaces its trade in ``fills``.

    Returns the incident columns with ``count_before``, ``count_after`` and
    ``revision``: RAISED where there are more than before, else CLEARED.  A
    changed message is the old text cleared and the new one raised.

    The changed trades, and the fills that share an order or a stretch of time
    with them, are written to the session's work folder: every later step
    starts from these small tables, whose sizes the planner then knows, and all
    fills are searched once for each.
    """
    pricing.threshold_literal(threshold)
    changes = _written(changed_trades(fills, _written(corrections, "corrections")), "changed-trades")
    width = F.lit(max(window_micros(window_seconds), 1))
    order_ids = changes.where("order_id is not null").select("order_id").distinct()
    their_orders = orders.join(order_ids, "order_id", "left_semi")
    their_fills = _written(fills.select(*FILL_COLUMNS).join(order_ids, "order_id", "left_semi"), "fills-of-changed-orders")

    def stretch(offset: int = 0) -> Column:
        return F.floor(F.unix_micros("execution_timestamp") / width) + offset

    place = ["account_id", "symbol", "stretch"]
    stretches = changes.select("account_id", "symbol", F.explode(F.array(stretch(-1), stretch(), stretch(1))).alias("stretch")).distinct()
    near_fills = fills.select(*FILL_COLUMNS).withColumn("stretch", stretch()).join(stretches, place, "left_semi").drop("stretch")
    near_fills = _written(near_fills, "fills-near-changed-trades")

    def counted(of_orders: DataFrame, of_pairs: DataFrame, side: str) -> DataFrame:
        incidents = order_incidents(their_orders, of_orders, threshold).unionByName(select_incidents(wash_trade_incidents(of_pairs, window_seconds)))
        return incidents.select("*", *[F.lit(int(side == name)).alias(name) for name in ("count_before", "count_after")])

    before = counted(their_fills, near_fills, "count_before")
    after = counted(_after(their_fills, changes), _after(near_fills, changes), "count_after")
    both = before.unionByName(after).groupBy(*INCIDENT_COLUMNS).agg(F.sum("count_before").alias("count_before"), F.sum("count_after").alias("count_after"))
    revision = F.when(F.col("count_after") > F.col("count_before"), F.lit(RAISED)).otherwise(F.lit(CLEARED))
    return both.where("count_before != count_after").withColumn("revision", revision)


def incident_revisions(
    orders: DataFrame, fills: DataFrame, raw_feed: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10
) -> DataFrame:
    """Incidents that a fill feed clears and raises; of several valid messages for a trade, the latest counts."""
    latest = feed_ops.latest_messages(feed_ops.load_fill_feed(raw_feed))
    return revised_incidents(orders, fills, latest, window_seconds, threshold)
