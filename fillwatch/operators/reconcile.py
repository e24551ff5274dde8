"""Order-to-fill reconciliation.

An order is a distinct (order_id, account_id, symbol, order_quantity) of the
order table; exact repeated rows of either table count once.  A fill belongs to
an order when the order IDs are equal exactly; the fill's own account, symbol
and side are ignored.

Plan shape: fills are de-duplicated and summed per ``order_id`` *before* the
join (partial and final hash aggregate), so the join sees one row per order on
each side and never fans out, whatever the number of fills per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.text import whole_number
from fillwatch.operators.incidents import incident_columns
from fillwatch.schemas import DROPPED_FILL_BREAK, VOLUME_DRIFT_MISMATCH

ORDER_KEY = ["order_id", "account_id", "symbol", "order_quantity"]

DROPPED_FILL = "DROPPED_FILL"
QUANTITY_MISMATCH = "QUANTITY_MISMATCH"
RECONCILED = "RECONCILED"


def distinct_orders(orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders as distinct keys (NULLs group as equal)."""
    return orders.select(*ORDER_KEY, *extra).distinct()


def fill_totals(fills: DataFrame, repeated: bool = True) -> DataFrame:
    """Per order_id: summed quantity and number of distinct fills with a quantity.

    Exact repeated fill rows count once; rows that only share a trade_id count
    separately.  Fills without an order_id match nothing and are dropped here.
    Fills that are known not to be ``repeated`` are summed as they come.
    """
    known = fills.where(F.col("order_id").isNotNull())
    return (
        (known.distinct() if repeated else known)
        .groupBy("order_id")
        .agg(
            F.sum("executed_quantity").alias("_sum"),
            F.count("executed_quantity").alias("_priced_fills"),
        )
    )


def order_totals(orders: DataFrame, fills: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Orders with their executed total (0 when none) and count of quantity fills."""
    totals = fill_totals(fills)
    return (
        distinct_orders(orders, extra)
        .join(totals, "order_id", "left")
        .select(
            *ORDER_KEY,
            *extra,
            F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("total_executed_quantity"),
            F.coalesce(F.col("_priced_fills"), F.lit(0)).cast("bigint").alias("priced_fill_count"),
        )
    )


def order_fill_totals(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Executed quantity per order, zero when the order has no fills."""
    return order_totals(orders, fills).select(*ORDER_KEY, "total_executed_quantity")


def _status(totals: DataFrame) -> DataFrame:
    total = F.col("total_executed_quantity")
    ordered = F.col("order_quantity")
    status = (
        F.when(F.col("priced_fill_count") == 0, F.lit(DROPPED_FILL))
        .when(ordered.isNotNull() & (ordered != total), F.lit(QUANTITY_MISMATCH))
        .otherwise(F.lit(RECONCILED))
    )
    return totals.withColumn("quantity_drift", (ordered - total).cast("bigint")).withColumn(
        "reconciliation_status", status
    )


def reconciliation_status(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Every order with drift (ordered minus executed) and a status.

    DROPPED_FILL when no fill with a quantity exists, QUANTITY_MISMATCH when
    the total differs from a known ordered quantity, else RECONCILED.  Fills
    netting to zero are a mismatch here, though the incident rule treats a
    zero total as a dropped fill.
    """
    return _status(order_totals(orders, fills)).select(
        *ORDER_KEY, "total_executed_quantity", "quantity_drift", "reconciliation_status"
    )


def status_from_totals(totals: DataFrame) -> DataFrame:
    """Status columns for a frame that already has totals and fill counts."""
    return _status(totals)


def _dropped(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("total_executed_quantity") == 0)


def _drifted(totals: DataFrame) -> DataFrame:
    total = F.col("total_executed_quantity")
    ordered = F.col("order_quantity")
    return totals.where((total != 0) & ordered.isNotNull() & (ordered != total))


def dropped_fill_message() -> F.Column:
    return F.concat(
        F.lit("Order "),
        F.coalesce(F.col("order_id"), F.lit("None")),
        F.lit(" placed for "),
        whole_number(F.col("order_quantity")),
        F.lit(" shares but 0 fills recorded in trade ledger."),
    )


def drift_message() -> F.Column:
    total = F.col("total_executed_quantity")
    ordered = F.col("order_quantity")
    return F.concat(
        F.lit("Order quantity ("),
        whole_number(ordered),
        F.lit(") does not match executed total ("),
        whole_number(total),
        F.lit("). Drift: "),
        whole_number(ordered - total),
        F.lit(" units."),
    )


def reconciliation_incidents_from_totals(totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dropped-fill and drift incidents in one pass over order totals.

    A zero total (no fills, NULL quantities only, or fills netting to zero)
    raises DROPPED_FILL_BREAK; a non-zero total that differs from the ordered
    quantity raises VOLUME_DRIFT_MISMATCH.  The two are disjoint.
    """
    total = F.col("total_executed_quantity")
    ordered = F.col("order_quantity")
    is_dropped = total == 0
    is_drift = (total != 0) & ordered.isNotNull() & (ordered != total)
    flagged = totals.where(is_dropped | is_drift)
    dropped = F.col("total_executed_quantity") == 0
    return flagged.select(
        *incident_columns(
            incident_type=F.when(dropped, F.lit(DROPPED_FILL_BREAK)).otherwise(F.lit(VOLUME_DRIFT_MISMATCH)),
            severity=F.when(dropped, F.lit("HIGH")).otherwise(F.lit("MEDIUM")),
            account_id=F.col("account_id"),
            symbol=F.col("symbol"),
            order_id=F.col("order_id"),
            trade_id=F.lit(None).cast("string"),
            details=F.when(dropped, dropped_fill_message()).otherwise(drift_message()),
        ),
        *keep,
    )


def dropped_fill_incidents(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """One HIGH incident per order whose executed total is zero."""
    return _dropped(order_totals(orders, fills)).select(
        *incident_columns(
            incident_type=F.lit(DROPPED_FILL_BREAK),
            severity=F.lit("HIGH"),
            account_id=F.col("account_id"),
            symbol=F.col("symbol"),
            order_id=F.col("order_id"),
            trade_id=F.lit(None).cast("string"),
            details=dropped_fill_message(),
        )
    )


def volume_drift_incidents(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """One MEDIUM incident per under- or over-filled order with a non-zero total."""
    return _drifted(order_totals(orders, fills)).select(
        *incident_columns(
            incident_type=F.lit(VOLUME_DRIFT_MISMATCH),
            severity=F.lit("MEDIUM"),
            account_id=F.col("account_id"),
            symbol=F.col("symbol"),
            order_id=F.col("order_id"),
            trade_id=F.lit(None).cast("string"),
            details=drift_message(),
        )
    )


def netted_to_zero_orders(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Orders whose fills exist but net to zero.

    Reconciliation calls these QUANTITY_MISMATCH while the incident rule calls
    them dropped fills, so they deserve a separate look.
    """
    return (
        order_totals(orders, fills)
        .where((F.col("priced_fill_count") > 0) & (F.col("total_executed_quantity") == 0))
        .select(*ORDER_KEY, F.col("priced_fill_count").alias("fill_count"))
    )


def dropped_fills_with_grace(orders: DataFrame, fills: DataFrame, as_of, grace_micros: int) -> DataFrame:
    """Orders with no executed quantity as of a cut-off, DROPPED or still PENDING.

    Only fills executed at or before ``as_of`` count; orders placed after it
    are ignored.  An order placed within ``grace`` before the cut-off is
    PENDING, any earlier (or undated) one DROPPED.
    """
    from fillwatch.functions.timeutil import timestamp_literal

    cutoff = timestamp_literal(as_of)
    counted_fills = fills.where(F.col("execution_timestamp") <= cutoff)
    placed = orders.where(F.col("order_timestamp").isNull() | (F.col("order_timestamp") <= cutoff))
    totals = order_totals(placed, counted_fills, extra=("order_timestamp",))
    pending = F.col("order_timestamp").isNotNull() & (
        F.unix_micros(F.col("order_timestamp")) > F.unix_micros(cutoff) - F.lit(grace_micros)
    )
    return totals.where(F.col("total_executed_quantity") == 0).select(
        *ORDER_KEY,
        "order_timestamp",
        F.when(pending, F.lit("PENDING")).otherwise(F.lit("DROPPED")).alias("status"),
    )


def fill_rate_by_account(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Per order account: orders, ordered and executed volume, breaks."""
    totals = order_totals(orders, fills)
    total = F.col("total_executed_quantity")
    ordered = F.col("order_quantity")
    return totals.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(ordered), F.lit(0)).cast("bigint").alias("ordered_quantity"),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("executed_quantity"),
        F.count(F.when(total == 0, 1)).alias("dropped_count"),
        F.count(F.when((total != 0) & ordered.isNotNull() & (ordered != total), 1)).alias("mismatch_count"),
    )


def reconciliation_summary_by_symbol(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Per order symbol: reconciled, mismatched and dropped orders and net drift."""
    status = F.col("reconciliation_status")
    return (
        reconciliation_status(orders, fills)
        .groupBy("symbol")
        .agg(
            F.count(F.when(status == RECONCILED, 1)).alias("reconciled_orders"),
            F.count(F.when(status == QUANTITY_MISMATCH, 1)).alias("mismatched_orders"),
            F.count(F.when(status == DROPPED_FILL, 1)).alias("dropped_orders"),
            F.coalesce(F.sum("quantity_drift"), F.lit(0)).cast("bigint").alias("net_drift"),
        )
    )


def reconciliation_breaks_by_day(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Daily trend of dropped and mismatched orders by order placement date.

    An order whose distinct rows carry several dates counts once per date.
    """
    from fillwatch.functions.timeutil import utc_date

    dated = orders.withColumn("order_date", utc_date(F.col("order_timestamp")))
    keyed = _status(order_totals(dated, fills, extra=("order_date",)))
    s = F.col("reconciliation_status")
    return keyed.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(s == DROPPED_FILL, 1)).alias("dropped_count"),
        F.count(F.when(s == QUANTITY_MISMATCH, 1)).alias("mismatch_count"),
    )


def reconciliation_sessions(orders: DataFrame, fills: DataFrame, gap_micros: int) -> DataFrame:
    """Batch form of session reconciliation: one row per quiet-gap session of an order_id.

    An order_id's events are its distinct order rows (at order_timestamp) and
    distinct fill rows (at execution_timestamp); events more than the gap
    apart start a new session.

    Events are first summarised per order_id and gap-wide time bucket.  Two
    events of one bucket are never more than the gap apart, so a session can
    only start at the earliest event of a bucket, and it does exactly when the
    previous occupied bucket of the order ended more than the gap earlier.
    The summaries are partial aggregates combined before the shuffle, and the
    running count that cuts sessions walks one row per occupied bucket, so an
    order with millions of fills costs its time span over the gap, not its
    event count, in any one task.
    """
    from pyspark.sql import Window

    from fillwatch.schemas import FILL_COLUMNS, ORDER_COLUMNS

    order_events = orders.select(*ORDER_COLUMNS).distinct().select(
        "order_id",
        F.col("order_timestamp").alias("t"),
        F.lit(1).alias("is_order"),
        F.col("order_quantity").alias("ordered"),
        F.lit(None).cast("bigint").alias("executed"),
    )
    fill_events = fills.select(*FILL_COLUMNS).distinct().select(
        "order_id",
        F.col("execution_timestamp").alias("t"),
        F.lit(0).alias("is_order"),
        F.lit(None).cast("bigint").alias("ordered"),
        F.col("executed_quantity").alias("executed"),
    )
    events = order_events.unionByName(fill_events).where(F.col("order_id").isNotNull() & F.col("t").isNotNull())
    width = F.lit(max(int(gap_micros), 1))
    micros = F.unix_micros("t")
    buckets = events.groupBy("order_id", (micros - F.pmod(micros, width)).alias("_bucket")).agg(
        F.min("t").alias("_first"),
        F.max("t").alias("_last"),
        F.sum("is_order").alias("_order_rows"),
        F.sum(1 - F.col("is_order")).alias("_fill_rows"),
        F.min("ordered").alias("_low"),
        F.max("ordered").alias("_high"),
        F.count("executed").alias("_executed_count"),
        F.sum("executed").alias("_executed_sum"),
    )
    by_bucket = Window.partitionBy("order_id").orderBy("_bucket")
    previous_end = F.lag(F.unix_micros("_last")).over(by_bucket)
    starts = buckets.withColumn(
        "_new",
        F.when(previous_end.isNull() | (F.unix_micros("_first") - previous_end > F.lit(int(gap_micros))), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    grouped = numbered.groupBy("order_id", "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_order_rows").alias("order_rows"),
        F.sum("_fill_rows").alias("fill_rows"),
        F.min("_low").alias("_low"),
        F.max("_high").alias("_high"),
        F.sum("_executed_count").alias("_executed_count"),
        F.sum("_executed_sum").alias("_executed_sum"),
    )
    low, high = F.col("_low"), F.col("_high")
    ordered = F.when(low == high, low)
    status = (
        F.when(F.col("order_rows") == 0, F.lit("ORPHAN_FILLS"))
        .when(low < high, F.lit("AMBIGUOUS_ORDER"))
        .when(F.col("_executed_count") == 0, F.lit("DROPPED_FILL"))
        .when(ordered.isNull() | (F.coalesce(F.col("_executed_sum"), F.lit(0)) != ordered), F.lit("QUANTITY_MISMATCH"))
        .otherwise(F.lit("RECONCILED"))
    )
    return grouped.select(
        "order_id",
        "session_start",
        "session_end",
        "order_rows",
        "fill_rows",
        ordered.alias("ordered_quantity"),
        F.coalesce(F.col("_executed_sum"), F.lit(0)).cast("bigint").alias("executed_quantity"),
        status.alias("status"),
    )


def dropped_fill_alerts(orders: DataFrame, first_fills: DataFrame, grace_micros: int) -> DataFrame:
    """Orders without a non-zero fill within ``grace`` of placement.

    ``first_fills`` holds per order_id the earliest execution time of its
    fills with a non-NULL, non-zero quantity and a time.  LATE_FILL when such
    a fill came after the grace period, NO_FILL when none came at all.
    """
    keys = (
        orders.select("order_id", "account_id", "symbol", "order_quantity", "order_timestamp")
        .where(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .distinct()
    )
    joined = keys.join(first_fills, "order_id", "left")
    deadline = F.unix_micros("order_timestamp") + F.lit(grace_micros)
    first = F.col("first_fill_time")
    return joined.where(first.isNull() | (F.unix_micros(first) > deadline)).select(
        "order_id",
        "account_id",
        "symbol",
        "order_quantity",
        "order_timestamp",
        "first_fill_time",
        F.when(first.isNull(), F.lit("NO_FILL")).otherwise(F.lit("LATE_FILL")).alias("status"),
    )


def first_qualifying_fills(fills: DataFrame) -> DataFrame:
    """Per order_id, the earliest time of a fill with a non-zero quantity."""
    q = F.col("executed_quantity")
    return (
        fills.where(
            F.col("order_id").isNotNull() & q.isNotNull() & (q != 0) & F.col("execution_timestamp").isNotNull()
        )
        .groupBy("order_id")
        .agg(F.min("execution_timestamp").alias("first_fill_time"))
    )
