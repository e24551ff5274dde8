"""Typing and validation of raw fill messages from the venue gateway.

A message is valid when:

* trade_id, order_id, account_id and symbol are present and not empty;
* side is NULL or exactly BUY or SELL;
* executed_quantity, outer spaces removed, is an optional minus sign and
  digits within the 64-bit range;
* execution_price, outer spaces removed, is an optional minus sign, digits
  and optionally a point and digits, fitting DECIMAL(15,2) after rounding half
  up to two places;
* execution_timestamp is a real UTC date and time written
  ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, or the same with
  ``T`` between date and time and a trailing ``Z``.

Replays of one ``msg_seq`` are copies and count once.  All parsing is
JVM-side column expressions; no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.schemas import FILL_COLUMNS, PRICE

QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z)\z"

REASONS = ("missing_field", "bad_side", "bad_quantity", "bad_price", "bad_timestamp")
REQUIRED_TEXT = ("trade_id", "order_id", "account_id", "symbol")


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +$", "")


def parse_quantity(raw: Column) -> Column:
    """Whole number within the 64-bit range, else NULL."""
    text = _trim_spaces(raw)
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("bigint"))


def parse_price(raw: Column) -> Column:
    """Plain signed decimal rounded half up to DECIMAL(15,2), else NULL."""
    text = _trim_spaces(raw)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE))


def parse_timestamp(raw: Column) -> Column:
    """UTC instant of a well-formed, real date and time, else NULL."""
    normal = F.regexp_replace(F.regexp_replace(raw, "T", " "), "Z$", "")
    instant = F.try_to_timestamp(F.concat(normal, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"))
    return F.when(raw.rlike(TIMESTAMP_PATTERN), instant)


def checked_feed(feed: DataFrame) -> DataFrame:
    """Distinct messages with parsed values and the reasons each one fails."""
    messages = feed.dropDuplicates(["msg_seq"])
    quantity = parse_quantity(F.col("executed_quantity"))
    price = parse_price(F.col("execution_price"))
    ts = parse_timestamp(F.col("execution_timestamp"))
    missing = F.lit(False)
    for c in REQUIRED_TEXT:
        missing = missing | F.col(c).isNull() | (F.col(c) == "")
    bad_side = F.col("side").isNotNull() & ~F.col("side").isin("BUY", "SELL")
    with_values = messages.select(
        "*",
        quantity.alias("_quantity"),
        price.alias("_price"),
        ts.alias("_ts"),
        missing.alias("_missing"),
        bad_side.alias("_bad_side"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(F.col("_missing"), F.lit("missing_field")),
            F.when(F.col("_bad_side"), F.lit("bad_side")),
            F.when(F.col("_quantity").isNull(), F.lit("bad_quantity")),
            F.when(F.col("_price").isNull(), F.lit("bad_price")),
            F.when(F.col("_ts").isNull(), F.lit("bad_timestamp")),
        )
    )
    return with_values.withColumn("reasons", reasons)


def load_fill_feed(feed: DataFrame) -> DataFrame:
    """Valid messages typed as fills, one row per msg_seq."""
    return valid_messages(checked_feed(feed))


def valid_messages(checked: DataFrame) -> DataFrame:
    """The valid ones of checked messages, typed as fills."""
    return (
        checked
        .where(F.size("reasons") == 0)
        .select(
            "msg_seq",
            "received_at",
            "trade_id",
            "order_id",
            "account_id",
            "symbol",
            "side",
            F.col("_quantity").alias("executed_quantity"),
            F.col("_price").alias("execution_price"),
            F.col("_ts").alias("execution_timestamp"),
        )
    )


def fill_feed_quarantine(feed: DataFrame) -> DataFrame:
    """Invalid messages with their raw text and the reasons they fail."""
    return invalid_messages(checked_feed(feed))


def invalid_messages(checked: DataFrame) -> DataFrame:
    """The invalid ones of checked messages, as they came, with their reasons."""
    return (
        checked
        .where(F.size("reasons") > 0)
        .select(
            "msg_seq",
            "received_at",
            "trade_id",
            "order_id",
            "account_id",
            "symbol",
            "side",
            "executed_quantity",
            "execution_price",
            "execution_timestamp",
            "reasons",
        )
    )


def as_fills(valid: DataFrame) -> DataFrame:
    return valid.select(*FILL_COLUMNS)


def new_trades(valid: DataFrame, fills: DataFrame) -> DataFrame:
    """One row per trade_id absent from ``fills``: the lowest valid msg_seq wins."""
    unseen = valid.join(fills.select("trade_id").where(F.col("trade_id").isNotNull()), "trade_id", "left_anti")
    first = unseen.groupBy("trade_id").agg(F.min_by(F.struct(*FILL_COLUMNS[1:]), F.col("msg_seq")).alias("m"))
    return first.select("trade_id", *[F.col(f"m.{c}").alias(c) for c in FILL_COLUMNS[1:]])


def fill_feed_conflicts(valid: DataFrame, fills: DataFrame) -> DataFrame:
    """Valid messages re-sending a stored trade with values no stored row has."""
    values = FILL_COLUMNS[1:]
    stored = fills.select(*FILL_COLUMNS).where(F.col("trade_id").isNotNull()).distinct()
    stored = stored.select("trade_id", *[F.col(c).alias(f"s_{c}") for c in values])
    matched = valid.join(stored, "trade_id")
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    return (
        matched.groupBy("msg_seq", "trade_id", "received_at")
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.max(same.cast("int")).alias("_same"))
        .where(F.col("_same") == 0)
        .select("msg_seq", "trade_id", "received_at", "stored_rows")
    )


def late_fill_arrivals(valid: DataFrame, lateness_micros: int) -> DataFrame:
    """Valid messages received more than ``lateness`` after their execution time."""
    gap = F.unix_micros("received_at") - F.unix_micros("execution_timestamp")
    return valid.where(gap > F.lit(lateness_micros)).select(
        "msg_seq", "trade_id", "execution_timestamp", "received_at", (gap / F.lit(1e6)).alias("delay_seconds")
    )


def latest_messages(valid: DataFrame) -> DataFrame:
    """One row per trade_id carrying its highest msg_seq's values."""
    last = valid.groupBy("trade_id").agg(F.max_by(F.struct(*FILL_COLUMNS[1:]), F.col("msg_seq")).alias("m"))
    return last.select("trade_id", *[F.col(f"m.{c}").alias(c) for c in FILL_COLUMNS[1:]])


def merge_corrections(fills: DataFrame, valid: DataFrame) -> DataFrame:
    """The fills store after upserting the latest valid message of every trade."""
    latest = latest_messages(valid)
    kept = fills.select(*FILL_COLUMNS).join(latest.select("trade_id"), "trade_id", "left_anti")
    return kept.unionByName(latest.select(*FILL_COLUMNS)).distinct()
