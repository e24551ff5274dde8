"""Reports that count wash pairs without listing them.

A busy account's pairs grow with the square of its activity, its fills do not.
The reports here therefore sort the fills of an account and symbol by time and
read each fill's number of partners off running BUY and SELL counts: those up
to the end of its window less those before its start.

Time is cut into buckets of eight windows, and a fill near an edge is copied
to the next bucket, so a busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import utc_date, window_micros
from fillwatch.operators.graph import connected_components
from fillwatch.operators.wash import legs_of, pairs_from_legs
from fillwatch.session import checkpoint_root

# Windows compared by the window-sensitivity report, in seconds.
SENSITIVITY_WINDOWS = (0.0, 1.0, 2.5, 5.0, 10.0, 30.0, 60.0)

_BUCKET = ("account_id", "symbol", "bucket")


def _is_buy() -> Column:
    return F.col("side") == "BUY"


def _in_buckets(legs: DataFrame, reach_us: int) -> DataFrame:
    """Legs in every time bucket that needs them; ``home`` marks the copy whose own bucket it is."""
    span = F.lit(8 * max(reach_us, 1))

    def bucket(us: Column) -> Column:
        return F.floor(us / span)

    needed = F.array_distinct(F.array(bucket(F.col("us") - reach_us), bucket(F.col("us") + reach_us)))
    return legs.withColumn("bucket", F.explode(needed)).withColumn("home", F.col("bucket") == bucket(F.col("us")))


def _without_repeats(copies: DataFrame) -> DataFrame:
    """One of each set of equal rows, found in the time order that the counts need anyway, so nothing is held twice."""
    keys = [*_BUCKET, "us"]
    equal = Window.partitionBy(*keys, *[c for c in copies.columns if c not in keys]).orderBy("us")
    return copies.withColumn("copy", F.row_number().over(equal)).where("copy = 1").drop("copy")


def partner_counts(legs: DataFrame, repeated: bool = False, **ranges: tuple[int, int]) -> DataFrame:
    """``legs`` and, per named range, how many legs of the other side and another trade lie in it.

    A range ``(low, high)`` covers execution times from ``low`` to ``high``
    microseconds after the leg's own, both included.  Where legs may be
    ``repeated``, they are de-duplicated where the buckets gather them.
    """
    near = Window.partitionBy(*_BUCKET).orderBy("us")
    same_trade = Window.partitionBy(*_BUCKET, "trade_id").orderBy("us")

    def others(window, low: int, high: int) -> Column:
        def until(offset: int, counted: Column) -> Column:
            return F.count(F.when(counted, 1)).over(window.rangeBetween(Window.unboundedPreceding, offset))

        return F.when(_is_buy(), until(high, ~_is_buy()) - until(low - 1, ~_is_buy())).otherwise(until(high, _is_buy()) - until(low - 1, _is_buy()))

    copies = _in_buckets(legs, max(abs(bound) for bounds in ranges.values() for bound in bounds))
    if repeated:
        copies = _without_repeats(copies.repartition(*_BUCKET))
    counted = copies.select("*", *[(others(near, *r) - others(same_trade, *r)).alias(name) for name, r in ranges.items()])
    return counted.where("home").select(*legs.columns, *ranges)


def _paired_legs(fills: DataFrame, window_seconds: float) -> DataFrame:
    """Legs that are in a wash pair, with their number of ``partners``."""
    width = window_micros(window_seconds)
    return partner_counts(legs_of(fills).where("trade_id is not null"), partners=(-width, width)).where("partners > 0")


def wash_pair_counts(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Wash pairs per account and symbol, with the distinct buys and sells in them."""
    return _paired_legs(fills, window_seconds).groupBy("account_id", "symbol").agg(
        F.sum(F.when(_is_buy(), F.col("partners"))).alias("pair_count"),
        F.count_distinct(F.when(_is_buy(), F.col("trade_id"))).alias("buy_trades"),
        F.count_distinct(F.when(~_is_buy(), F.col("trade_id"))).alias("sell_trades"),
    )


def wash_pairs_by_window(fills: DataFrame, windows=SENSITIVITY_WINDOWS) -> DataFrame:
    """Number of wash pairs at each of several windows, from one sort of the fills."""
    widths = {f"w{i}": (float(w), window_micros(w)) for i, w in enumerate(sorted(windows))}
    legs = legs_of(fills).where("trade_id is not null")
    counted = partner_counts(legs, **{name: (-width, width) for name, (_, width) in widths.items()}).where(_is_buy())
    totals = counted.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in widths])
    rows = [F.struct(F.lit(seconds).alias("window_seconds"), F.col(name).alias("pair_count")) for name, (seconds, _) in widths.items()]
    return totals.select(F.inline(F.array(*rows)))


def top_wash_accounts(fills: DataFrame, window_seconds: float = 10.0, top: int = 10) -> DataFrame:
    """The account-symbol pairs with the most wash pairs (ties by account, symbol)."""
    order = (F.col("pair_count").desc(), F.col("account_id").asc(), F.col("symbol").asc())
    ranked = wash_pair_counts(fills, window_seconds).orderBy(*order).limit(top)
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank")
    return ranked.select(rank, "account_id", "symbol", "pair_count", "buy_trades", "sell_trades")


def wash_pair_daily_counts(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Pairs, accounts and account-symbols per UTC date of the pair's earlier fill.

    Each pair is counted at its earlier leg, and at its buy if both have one time.
    """
    width = window_micros(window_seconds)
    counted = partner_counts(legs_of(fills).where("trade_id is not null"), from_now=(0, width), later=(1, width))
    pairs = F.when(_is_buy(), F.col("from_now")).otherwise(F.col("later"))
    return counted.withColumn("pairs", pairs).where("pairs > 0").groupBy(utc_date(F.col("ts")).alias("pair_date")).agg(
        F.sum("pairs").alias("pair_count"),
        F.count_distinct("account_id").alias("account_count"),
        F.count_distinct("account_id", "symbol").alias("symbol_count"),
    )


def _nearest_links(legs: DataFrame, width: int) -> DataFrame:
    """Each leg with the nearest one of the other side before and after it, if within ``width``.

    These links, at most two a leg, connect the same legs as all pairs do:
    between the two legs of a pair, each change of side is itself a link.
    """
    bucket, order, here = Window.partitionBy(*_BUCKET), ("us", "side", "trade_id", "order_id"), F.struct("us", "trade_id")
    copies = _in_buckets(legs, width)

    def last_other(columns: list[Column]) -> Column:
        so_far = bucket.orderBy(*columns).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(_is_buy(), F.last(F.when(~_is_buy(), here), True).over(so_far)).otherwise(F.last(F.when(_is_buy(), here), True).over(so_far))

    neighbours = F.array(last_other([F.col(c).asc() for c in order]), last_other([F.col(c).desc() for c in order]))
    links = copies.withColumn("neighbours", neighbours).where("home").withColumn("other", F.explode("neighbours"))
    return links.where(F.abs(F.col("other.us") - F.col("us")) <= width)


def wash_episodes(fills: DataFrame, window_seconds: float = 10.0) -> DataFrame:
    """Connected chains of trades linked by wash pairs, one row per episode.

    ``pair_count`` counts pairs of trade ids.  Only trades that were reported
    with several orders or times can repeat such a pair; theirs are listed and
    de-duplicated, all others are counted.
    """
    width = window_micros(window_seconds)

    def node(trade: str) -> Column:
        return F.concat_ws("\u0000", "account_id", "symbol", trade)

    checkpoint_root(fills.sparkSession)
    reports = F.count("*").over(Window.partitionBy("account_id", "symbol", "trade_id", "side"))
    legs = _paired_legs(fills, window_seconds).withColumn("reports", reports).checkpoint()
    components = connected_components(_nearest_links(legs, width).select(node("trade_id").alias("src"), node("other.trade_id").alias("dst")))

    counted = partner_counts(legs.where("reports = 1"), pairs=(-width, width)).where(_is_buy())
    repeated_buys = pairs_from_legs(legs.where("reports > 1 or side = 'SELL'"), width)
    repeated_sells = pairs_from_legs(legs.where("(side = 'BUY') = (reports = 1)"), width)
    listed = repeated_buys.unionByName(repeated_sells).select("account_id", "symbol", "buy_trade_id", "sell_trade_id").distinct()
    columns = ["account_id", "symbol", "trade_id", "ts", "pairs"]
    rows = (
        legs.withColumn("pairs", F.lit(0).cast("bigint")).select(columns)
        .union(counted.select(columns))
        .union(listed.selectExpr("account_id", "symbol", "buy_trade_id", "cast(null as timestamp)", "1L"))
    )
    return rows.withColumn("node", node("trade_id")).join(components, "node").groupBy("component").agg(
        F.first("account_id").alias("account_id"),
        F.first("symbol").alias("symbol"),
        F.min("trade_id").alias("episode_id"),
        F.count_distinct("trade_id").alias("trade_count"),
        F.sum("pairs").alias("pair_count"),
        F.min("ts").alias("first_time"),
        F.max("ts").alias("last_time"),
    ).drop("component")
