"""One surveillance cycle: every check over orders and fills, and its daily slices.

The cycle is one lazy plan: reconciliation (dropped fills and volume drift
from one pass over per-order totals), the wash-trade interval join and the
off-market price join, combined with ``unionByName``.  Nothing is collected.

A daily slice must not cut orders from their fills, or pairs at midnight:
orders are selected by placement date and keep every fill whatever its date;
off-market combinations follow their order row's date; a wash pair belongs to
the date of its earlier fill and may take its partner from the next date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import date_of, timestamp_literal, utc_date, window_micros
from fillwatch.operators import pricing, reconcile, wash, wash_counts
from fillwatch.operators.incidents import select_incidents
from fillwatch.schemas import INCIDENT_COLUMNS, WASH_TRADE_DETECTED


def _check_parameters(window_seconds: float, threshold: float) -> None:
    window_micros(window_seconds)
    pricing.threshold_literal(threshold)


def surveillance_incidents(orders: DataFrame, fills: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10) -> DataFrame:
    """All incidents of one cycle: dropped fills, drift, wash trades, off-market prices."""
    _check_parameters(window_seconds, threshold)
    washes = wash.wash_trade_incidents(fills, window_seconds)
    return order_incidents(orders, fills, threshold).unionByName(select_incidents(washes))


def order_incidents(orders: DataFrame, fills: DataFrame, threshold: float) -> DataFrame:
    """Incidents found by comparing orders with their fills."""
    recon = reconcile.reconciliation_incidents_from_totals(reconcile.order_totals(orders, fills))
    return select_incidents(recon).unionByName(select_incidents(pricing.off_market_incidents(orders, fills, threshold)))


def incident_counts(orders: DataFrame, fills: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10) -> DataFrame:
    """Number of ``incidents`` of one cycle per account, symbol and type; wash pairs are counted, not listed."""
    _check_parameters(window_seconds, threshold)
    keys = ["account_id", "symbol", "incident_type"]
    others = order_incidents(orders, fills, threshold).groupBy(keys).agg(F.count("*").alias("incidents"))
    washes = wash_counts.wash_pair_counts(fills, window_seconds).withColumn("incident_type", F.lit(WASH_TRADE_DETECTED))
    return others.unionByName(washes.select(*keys, F.col("pair_count").alias("incidents")))


def dated_incidents(orders: DataFrame, fills: DataFrame, window_seconds: float = 10.0, threshold: float = 0.10) -> DataFrame:
    """Every cycle incident with the UTC trading date it belongs to (``incident_date``).

    Incidents of orders without a placement time have no date and are left out.
    """
    _check_parameters(window_seconds, threshold)
    keep = ("incident_date",)
    dated_orders = orders.withColumn("incident_date", utc_date(F.col("order_timestamp")))
    totals = reconcile.order_totals(dated_orders, fills, extra=keep).where(F.col("incident_date").isNotNull())
    recon = reconcile.reconciliation_incidents_from_totals(totals, keep)
    pairs = wash.wash_pairs_with_gap(fills, window_seconds).withColumn(
        "incident_date", utc_date(F.least("buy_time", "sell_time"))
    )
    washes = wash.incidents_from_pairs(pairs, keep)
    prices = pricing.fill_order_prices(fills, dated_orders, order_extra=keep).where(F.col("incident_date").isNotNull())
    offs = pricing.off_market_from_prices(prices, threshold, keep)
    columns = [*INCIDENT_COLUMNS, "incident_date"]
    return recon.select(*columns).unionByName(washes.select(*columns)).unionByName(offs.select(*columns))


def day_bounds(trade_date) -> tuple[Column, Column]:
    """[start, end) of a UTC calendar date as timestamp literals."""
    day = date_of(trade_date)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return timestamp_literal(start), timestamp_literal(start + dt.timedelta(days=1))


def daily_surveillance_run(
    orders: DataFrame, fills: DataFrame, trade_date, window_seconds: float = 10.0, threshold: float = 0.10
) -> DataFrame:
    """One trading date's incidents, reading only what that date needs.

    Orders are filtered by placement time (pushed down to the scan);
    reconciliation and price fills are limited to that date's orders by a
    semi-join; wash fills are limited to the date plus one window.
    """
    w_us = window_micros(window_seconds)
    pricing.threshold_literal(threshold)
    start, end = day_bounds(trade_date)
    placed = F.col("order_timestamp")
    day_orders = orders.where((placed >= start) & (placed < end))
    order_ids = day_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    their_fills = fills.join(order_ids, "order_id", "left_semi")
    recon = reconcile.reconciliation_incidents_from_totals(reconcile.order_totals(day_orders, their_fills))
    executed = F.col("execution_timestamp")
    wash_end = F.timestamp_micros(F.unix_micros(end) + F.lit(w_us))
    near_fills = fills.where((executed >= start) & (executed <= wash_end))
    pairs = wash.wash_pairs_with_gap(near_fills, window_seconds)
    first = F.least("buy_time", "sell_time")
    washes = wash.incidents_from_pairs(pairs.where((first >= start) & (first < end)))
    offs = pricing.off_market_from_prices(pricing.fill_order_prices(their_fills, day_orders), threshold)
    return select_incidents(recon).unionByName(select_incidents(washes)).unionByName(select_incidents(offs))
