"""Unsupervised scoring, a dropped-fill risk model, and account clustering.

All statistics are distributed aggregates: medians and spreads come from
``percentile_approx`` (a mergeable quantile sketch with bounded memory per
group), models are Spark ML estimators trained with distributed optimisers,
and per-account or per-symbol features are joined back on their keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import utc_date
from fillwatch.operators import reconcile
from fillwatch.schemas import FILL_COLUMNS
from fillwatch.session import checkpoint_root, work_dir

# Scale factor that turns a median absolute deviation into a standard deviation
# for normally distributed data.
MAD_TO_SIGMA = 1.4826


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that several statistics read to the shared work folder, so that they are computed once."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _robust_stats(df: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Per key: median and MAD-based spread of ``value`` (two sketch passes)."""
    medians = df.groupBy(key).agg(F.percentile_approx(value, 0.5, 1000).alias(f"{prefix}_median"))
    spreads = (
        df.join(medians, key)
        .groupBy(key)
        .agg(F.percentile_approx(F.abs(F.col(value) - F.col(f"{prefix}_median")), 0.5, 1000).alias(f"{prefix}_mad"))
    )
    return medians.join(spreads, key)


def _robust_z(value: Column, median: Column, mad: Column) -> Column:
    spread = F.greatest(mad * F.lit(MAD_TO_SIGMA), F.lit(1e-9))
    return F.coalesce(F.abs(value - median) / spread, F.lit(0.0))


def fill_anomaly_scores(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Score every distinct fill for unusual price, size and timing, without labels.

    * price: log price against the symbol's median log price;
    * size: log quantity against the account's median log quantity;
    * timing: seconds from placement to execution against the account's median
      (fills without an order use the time of day instead).

    Each is a robust z-score (distance from the median in MAD units); the
    anomaly score is their Euclidean norm, and ``score_rank`` is the fill's
    percentile among all fills (1.0 most unusual).
    """
    rows = fills.select(*FILL_COLUMNS).distinct()
    placed = orders.select("order_id", "order_timestamp").where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_timestamp").alias("placed_at")
    )
    seconds_of_day = (F.unix_micros("execution_timestamp") % F.lit(86_400_000_000)) / F.lit(1e6)
    features = _stored(rows.join(placed, "order_id", "left").select(
        *FILL_COLUMNS,
        F.when(F.col("execution_price") > 0, F.log(F.col("execution_price").cast("double"))).alias("log_price"),
        F.when(F.col("executed_quantity") > 0, F.log(F.col("executed_quantity").cast("double"))).alias("log_size"),
        F.coalesce(
            (F.unix_micros("execution_timestamp") - F.unix_micros("placed_at")) / F.lit(1e6), seconds_of_day
        ).alias("delay"),
    ), "fill-features")
    by_symbol = _robust_stats(features.where(F.col("log_price").isNotNull()), "symbol", "log_price", "p")
    by_account_size = _robust_stats(features.where(F.col("log_size").isNotNull()), "account_id", "log_size", "s")
    by_account_time = _robust_stats(features.where(F.col("delay").isNotNull()), "account_id", "delay", "t")
    scored = (
        features.join(by_symbol, "symbol", "left")
        .join(by_account_size, "account_id", "left")
        .join(by_account_time, "account_id", "left")
        .select(
            *FILL_COLUMNS,
            _robust_z(F.col("log_price"), F.col("p_median"), F.col("p_mad")).alias("price_score"),
            _robust_z(F.col("log_size"), F.col("s_median"), F.col("s_mad")).alias("size_score"),
            _robust_z(F.col("delay"), F.col("t_median"), F.col("t_mad")).alias("timing_score"),
        )
    )
    norm = F.sqrt(F.col("price_score") ** 2 + F.col("size_score") ** 2 + F.col("timing_score") ** 2)
    scored = scored.withColumn("anomaly_score", norm)
    # Percentile of each score against 99 cut points from one quantile sketch
    # of all scores: a fixed-size result, so it travels as a literal.
    cuts = scored.agg(F.percentile_approx("anomaly_score", [i / 100 for i in range(1, 100)], 10000)).first()[0] or []
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    below = F.size(F.filter(cut_array, lambda c: c <= F.col("anomaly_score")))
    return scored.withColumn("score_rank", (below + F.lit(1)) / F.lit(100.0))


def order_outcomes(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Distinct orders with placement time and whether their executed total was zero."""
    extra = ("side", "limit_price", "order_timestamp")
    totals = reconcile.order_totals(orders, fills, extra=extra)
    return totals.withColumn("dropped", (F.col("total_executed_quantity") == 0).cast("double"))


ROUTING = ("venue", "order_type", "time_in_force", "route")


def order_routing(updates: DataFrame) -> DataFrame:
    """How each order was first placed, by the order desk's log: its :data:`ROUTING` columns, one row per order."""
    how = F.struct(F.col("update_time").isNull().alias("undated"), "update_time", "update_id", *ROUTING)
    first = updates.where(F.col("update_type") == "NEW").groupBy("order_id").agg(F.min(how).alias("first"))
    return first.select("order_id", *[F.col(f"first.{name}").alias(name) for name in ROUTING])


def _outcomes_by(train: DataFrame, key: str) -> DataFrame:
    """Orders and dropped orders of the training dates per ``key``."""
    return train.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("dropped").alias(f"{key}_drops"), F.count(F.lit(1)).alias(f"{key}_orders"))


def _risk_features(df: DataFrame, outcomes: list[DataFrame], prior: float, smoothing: float, counted: bool) -> DataFrame:
    """Features of orders.  If the orders are ``counted`` in ``outcomes`` themselves, each one's own outcome is taken out."""
    q, own = F.col("order_quantity"), F.lit(int(counted))

    def others(key: str) -> Column:
        return F.coalesce(F.col(f"{key}_orders") - own, F.lit(0))

    def rate(key: str) -> Column:
        drops = F.coalesce(F.col(f"{key}_drops") - own * F.col("dropped"), F.lit(0.0))
        return (drops + F.lit(smoothing * prior)) / (others(key) + F.lit(smoothing))

    for table in outcomes:
        df = df.join(table, table.columns[0], "left")
    return (
        df.fillna("unknown", subset=list(ROUTING)).select(
            "*",
            rate("account_id").alias("f_account_rate"),
            rate("symbol").alias("f_symbol_rate"),
            F.log1p(others("account_id").cast("double")).alias("f_account_activity"),
            F.when(q.isNull() | (q <= 0), 1.0).otherwise(0.0).alias("f_bad_quantity"),
            F.when(q > 0, F.log(q.cast("double"))).otherwise(0.0).alias("f_log_quantity"),
            F.when(F.col("limit_price") > 0, F.log(F.col("limit_price").cast("double"))).otherwise(0.0).alias("f_log_limit"),
            F.when(F.col("limit_price").isNull() | (F.col("limit_price") <= 0), 1.0).otherwise(0.0).alias("f_bad_limit"),
            F.when(F.col("side").isin("BUY", "SELL"), 0.0).otherwise(1.0).alias("f_bad_side"),
            ((F.unix_micros("order_timestamp") % F.lit(86_400_000_000)) / F.lit(86_400_000_000.0)).alias("f_hour"),
        )
        .fillna(0.0, subset=["f_hour"])
    )


RISK_FEATURES = [
    "f_account_rate",
    "f_symbol_rate",
    "f_account_activity",
    "f_bad_quantity",
    "f_log_quantity",
    "f_log_limit",
    "f_bad_limit",
    "f_bad_side",
    "f_hour",
]
SCORED_COLUMNS = ["order_id", "account_id", "symbol", "order_quantity", "order_timestamp"]


def dropped_fill_risk_model(orders: DataFrame, fills: DataFrame, updates: DataFrame | None = None, split_date=None, smoothing: float = 20.0):
    """Train on orders placed before ``split_date`` and score the later ones.

    Features: smoothed dropped-fill rates of the order's account and symbol
    measured on the other orders of the training dates, account activity,
    quantity and limit sanity flags and sizes, side validity, hour of day and,
    given the order desk's log ``updates``, venue, order type, time in force
    and route.  A logistic regression is fitted with Spark ML.  Returns (scored later orders with
    ``risk`` and the actual ``dropped`` outcome, area under the ROC curve on
    those later orders).
    """
    outcomes = order_outcomes(orders, fills).where(F.col("order_timestamp").isNotNull())
    dated = outcomes.withColumn("order_date", utc_date(F.col("order_timestamp")))
    if updates is None:
        dated = dated.withColumns({name: F.lit(None).cast("string") for name in ROUTING})
    else:
        dated = dated.join(order_routing(updates), "order_id", "left")
    dated = _stored(dated, "order-outcomes")
    if split_date is None:
        lo, hi = dated.agg(F.min("order_date"), F.max("order_date")).first()
        split_date = lo + dt.timedelta(days=int((hi - lo).days * 0.7))
    split = F.lit(split_date).cast("date")
    train = dated.where(F.col("order_date") < split)
    later = dated.where(F.col("order_date") >= split)
    prior = train.agg(F.avg("dropped")).first()[0] or 0.0
    rates = [_outcomes_by(train, "account_id"), _outcomes_by(train, "symbol")]
    codes, flags = [f"{name}_code" for name in ROUTING], [f"{name}_flags" for name in ROUTING]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=list(ROUTING), outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=[*RISK_FEATURES, *flags], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="dropped", maxIter=50, regParam=0.01),
        ]
    ).fit(_stored(_risk_features(train, rates, prior, smoothing, counted=True).select("dropped", *RISK_FEATURES, *ROUTING), "risk-features"))
    scored = model.transform(_risk_features(later, rates, prior, smoothing, counted=False))
    scored = _stored(scored.select(*SCORED_COLUMNS, "dropped", "rawPrediction", "probability"), "scored-orders")
    auc = BinaryClassificationEvaluator(labelCol="dropped", rawPredictionCol="rawPrediction").evaluate(scored)
    result = scored.select(
        *SCORED_COLUMNS,
        vector_to_array("probability")[1].alias("risk"),
        (F.col("dropped") == 1.0).alias("dropped"),
    )
    return result, auc


def account_profiles(orders: DataFrame, fills: DataFrame, ledger: DataFrame, incident_counts: DataFrame) -> DataFrame:
    """One row per account: order, fill, reconciliation and incident behaviour.

    ``incident_counts`` holds ``incidents`` per ``account_id`` and ``incident_type``.
    """
    totals = reconcile.order_totals(orders, fills)
    total, ordered = F.col("total_executed_quantity"), F.col("order_quantity")
    order_side = totals.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.when(ordered > 0, F.log(ordered.cast("double")))).alias("avg_log_order_size"),
        F.avg((total == 0).cast("double")).alias("dropped_share"),
        F.avg(((total != 0) & ordered.isNotNull() & (ordered != total)).cast("double")).alias("drift_share"),
    )
    fill_side = fills.select(*FILL_COLUMNS).distinct().where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("symbol").alias("symbols"),
        F.avg((F.col("side") == "SELL").cast("double")).alias("sell_share"),
    )
    t = F.col("incident_type")
    incident_side = incident_counts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum(F.when(t == "WASH_TRADE_DETECTED", F.col("incidents"))).alias("wash_incidents"),
        F.sum(F.when(t == "OFF_MARKET_PRICE_SPIKE", F.col("incidents"))).alias("off_market_incidents"),
    )
    ledger_side = ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count_distinct("violation_id").alias("ledger_findings"),
        F.count_distinct("run_id").alias("ledger_runs"),
    )
    profile = (
        order_side.join(fill_side, "account_id", "full")
        .join(incident_side, "account_id", "left")
        .join(ledger_side, "account_id", "left")
    )
    return profile.fillna(0)


PROFILE_FEATURES = [
    "orders",
    "fills",
    "symbols",
    "avg_log_order_size",
    "dropped_share",
    "drift_share",
    "sell_share",
    "wash_incidents",
    "off_market_incidents",
    "ledger_findings",
    "ledger_runs",
]


def account_behavior_clusters(profiles: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised (log-scaled counts) account profiles.

    The profiles are checkpointed first, since scaling, clustering and the
    result read them again and again.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    counts = {"orders", "fills", "symbols", "wash_incidents", "off_market_incidents", "ledger_findings", "ledger_runs"}
    prepared = profiles.select(
        "*",
        *[
            (F.log1p(F.col(c).cast("double")) if c in counts else F.col(c).cast("double")).alias(f"x_{c}")
            for c in PROFILE_FEATURES
        ],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[f"x_{c}" for c in PROFILE_FEATURES], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return model.transform(prepared).select("account_id", "cluster", *PROFILE_FEATURES)
