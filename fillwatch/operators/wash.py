"""Wash-trade surveillance: one account buying and selling one symbol within seconds.

A pair is a BUY fill and a SELL fill of one account and symbol whose execution
times are at most ``window_seconds`` apart (inclusive, exact microseconds),
either first.  Every qualifying pair counts; price, quantity and the parent
order are ignored.

Plan shape (bucketed interval join): a plain equi-join on (account, symbol)
compares every buy with every sell of a busy account.  Instead each fill gets
``bucket = micros div width`` with a width of ``WINDOWS_PER_BUCKET`` windows;
each buy is copied to the buckets that its window touches, mostly one, and the
join key is (account, symbol, bucket).  A sell has exactly one bucket, so every
pair is produced exactly once and the work per key is bounded by a few windows
of activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.text import seconds_from_micros, two_places
from fillwatch.functions.timeutil import window_micros
from fillwatch.operators.incidents import incident_columns
from fillwatch.schemas import WASH_TRADE_DETECTED

WINDOWS_PER_BUCKET = 8

PAIR_COLUMNS = [
    "account_id",
    "symbol",
    "buy_trade_id",
    "sell_trade_id",
    "buy_order_id",
    "sell_order_id",
    "buy_time",
    "sell_time",
    "duration_seconds",
]


def _legs(fills: DataFrame, account: Column, symbol: Column, side: Column) -> DataFrame:
    """(account, symbol, side, trade, order, time) of pairable fills, repeated ones included."""
    return (
        fills.select(
            account.alias("account_id"),
            symbol.alias("symbol"),
            side.alias("side"),
            F.col("trade_id"),
            F.col("order_id"),
            F.col("execution_timestamp").alias("ts"),
        )
        .where(
            F.col("account_id").isNotNull()
            & F.col("symbol").isNotNull()
            & F.col("ts").isNotNull()
            & F.col("side").isin("BUY", "SELL")
        )
        .withColumn("us", F.unix_micros("ts"))
    )


def pairs_from_legs(legs: DataFrame, window_us: int, repeated: bool = False) -> DataFrame:
    """The bucketed interval self-join over prepared legs.

    Where legs may be ``repeated``, they are de-duplicated where the join
    gathers them, which makes every pair distinct without another shuffle.
    """
    width = max(window_us * WINDOWS_PER_BUCKET, 1)
    key = ["account_id", "symbol", "bucket"]

    def bucket(offset: int = 0) -> Column:
        return F.floor((F.col("us") + offset) / F.lit(width)).cast("bigint")

    def gathered(side: DataFrame) -> DataFrame:
        return side.repartition(*key).distinct() if repeated else side

    buys = legs.where(F.col("side") == "BUY").select(
        "account_id",
        "symbol",
        F.explode(F.sequence(bucket(-window_us), bucket(window_us))).alias("bucket"),
        F.col("trade_id").alias("buy_trade_id"),
        F.col("order_id").alias("buy_order_id"),
        F.col("ts").alias("buy_time"),
        F.col("us").alias("buy_us"),
    )
    sells = legs.where(F.col("side") == "SELL").select(
        "account_id",
        "symbol",
        bucket().alias("bucket"),
        F.col("trade_id").alias("sell_trade_id"),
        F.col("order_id").alias("sell_order_id"),
        F.col("ts").alias("sell_time"),
        F.col("us").alias("sell_us"),
    )
    gap = F.abs(F.col("buy_us") - F.col("sell_us"))
    return (
        gathered(buys).join(gathered(sells), key, "inner")
        .where((gap <= F.lit(window_us)) & (F.col("buy_trade_id") != F.col("sell_trade_id")))
        .select(
            "account_id",
            "symbol",
            "buy_trade_id",
            "sell_trade_id",
            "buy_order_id",
            "sell_order_id",
            "buy_time",
            "sell_time",
            (gap / F.lit(1e6)).alias("duration_seconds"),
            gap.alias("gap_us"),
        )
    )


def legs_of(fills: DataFrame) -> DataFrame:
    """The distinct pairable legs of ``fills``, with account, symbol and side taken as they are."""
    return _legs(fills, F.col("account_id"), F.col("symbol"), F.col("side")).distinct()


def wash_pairs_with_gap(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Pairs plus their exact gap in microseconds (``gap_us``)."""
    window_us = window_micros(window_seconds)
    return pairs_from_legs(_legs(fills, F.col("account_id"), F.col("symbol"), F.col("side")), window_us, repeated=True)


def wash_trade_pairs(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Every BUY/SELL pair of one account and symbol within the window."""
    return wash_pairs_with_gap(fills, window_seconds).select(*PAIR_COLUMNS)


def wash_trade_pairs_normalized(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Pairs found after trimming outer white space and upper-casing account, symbol and side."""
    window_us = window_micros(window_seconds)

    def norm(c: str) -> Column:
        cleaned = F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
        return F.when(cleaned != "", cleaned)

    legs = _legs(fills, norm("account_id"), norm("symbol"), norm("side"))
    return pairs_from_legs(legs, window_us, repeated=True).select(*PAIR_COLUMNS)


def wash_message(gap_us: Column, symbol: Column) -> Column:
    return F.concat(
        F.lit("Self-matching execution pattern on "),
        F.coalesce(symbol, F.lit("None")),
        F.lit(" within "),
        two_places(seconds_from_micros(gap_us)),
        F.lit("s window."),
    )


def incidents_from_pairs(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One CRITICAL incident per pair; IDs joined as 'buy,sell'."""
    return pairs.select(
        *incident_columns(
            incident_type=F.lit(WASH_TRADE_DETECTED),
            severity=F.lit("CRITICAL"),
            account_id=F.col("account_id"),
            symbol=F.col("symbol"),
            order_id=F.concat_ws(",", F.coalesce("buy_order_id", F.lit("None")), F.coalesce("sell_order_id", F.lit("None"))),
            trade_id=F.concat_ws(",", "buy_trade_id", "sell_trade_id"),
            details=wash_message(F.col("gap_us"), F.col("symbol")),
        ),
        *keep,
    )


def wash_trade_incidents(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """One CRITICAL wash-trade incident per qualifying pair."""
    return incidents_from_pairs(wash_pairs_with_gap(fills, window_seconds))


LINKED_PAIR_COLUMNS = [
    "group_id",
    "symbol",
    "buy_account_id",
    "sell_account_id",
    "buy_trade_id",
    "sell_trade_id",
    "buy_order_id",
    "sell_order_id",
    "buy_time",
    "sell_time",
    "duration_seconds",
]


def linked_account_wash_pairs(fills: DataFrame, groups: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """BUY/SELL pairs of one symbol by two different accounts of one linked group.

    The cross-account form of the wash check: accounts that ``groups``
    (``account_id``, ``group_id``) puts together are treated as one owner, so
    a buy by one and a sell by another within ``window_seconds`` (inclusive,
    exact microseconds) is a pair.  Pairs inside one account are left to the
    single-account check.  Both legs may carry the same trade_id: one trade
    booked between two linked accounts is the plainest case.

    Same plan shape as the single-account check, keyed by (group, symbol,
    bucket): a busy group's work is bounded by one window of its activity.
    The group table has one row per account, so its join is sized by the
    planner and split by adaptive skew handling when one account is hot.
    """
    window_us = window_micros(window_seconds)
    width = max(window_us, 1)
    members = groups.select("account_id", "group_id").where(F.col("group_id").isNotNull()).distinct()
    legs = legs_of(fills).join(members, "account_id")
    bucket = F.floor(F.col("us") / F.lit(width)).cast("bigint")

    def side(name: str, buckets: list[Column]) -> DataFrame:
        prefix = name.lower()
        return legs.where(F.col("side") == name).select(
            "group_id",
            "symbol",
            F.explode(F.array(*buckets)).alias("bucket"),
            F.col("account_id").alias(f"{prefix}_account_id"),
            F.col("trade_id").alias(f"{prefix}_trade_id"),
            F.col("order_id").alias(f"{prefix}_order_id"),
            F.col("ts").alias(f"{prefix}_time"),
            F.col("us").alias(f"{prefix}_us"),
        )

    buys = side("BUY", [bucket - 1, bucket, bucket + 1])
    sells = side("SELL", [bucket])
    gap = F.abs(F.col("buy_us") - F.col("sell_us"))
    return (
        buys.join(sells, ["group_id", "symbol", "bucket"], "inner")
        .where((gap <= F.lit(window_us)) & (F.col("buy_account_id") != F.col("sell_account_id")))
        .select(*LINKED_PAIR_COLUMNS[:-1], (gap / F.lit(1e6)).alias("duration_seconds"))
    )
