"""Batch jobs that read inputs, run checks and write to the stores.

Every job is restartable: each unit it writes (a ledger run, an ingest batch,
a merged version) is published atomically and skipped when already present,
so a rerun after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.functions.timeutil import date_of, utc_date, utc_timestamp
from fillwatch.operators import reconcile, validate
from fillwatch.operators.ordering import with_global_position
from fillwatch.plans.cycle import daily_surveillance_run, dated_incidents, surveillance_incidents
from fillwatch.plans.ledger import LedgerStore, append_run, numbering_order
from fillwatch.plans.store import VersionedTable, check_partition_value
from fillwatch.schemas import FILL_COLUMNS, FILL_SCHEMA, INCIDENT_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA
from fillwatch.session import written
from fillwatch.sources import feed as feed_ops
from fillwatch.sources import files

FILL_STORE_SCHEMA = T.StructType(list(FILL_SCHEMA.fields) + [T.StructField("batch_id", T.StringType())])


class FillStore:
    """The fills store: an initial load plus atomically appended ingest batches."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/fills", FILL_STORE_SCHEMA, "batch_id", base)

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, fills: DataFrame) -> "FillStore":
        """A store that starts from an existing fills table, read in place (never copied)."""
        return cls(spark, root, base=fills.select(*FILL_COLUMNS).withColumn("batch_id", F.lit("initial")))

    def read(self) -> DataFrame:
        return self.table.read().select(*FILL_COLUMNS)

    def read_batch(self, batch_id: str) -> DataFrame:
        return self.table.read_partition(batch_id).select(*FILL_COLUMNS)

    def insert(self, rows: DataFrame, batch_id: str) -> bool:
        return self.table.append_partition(rows.select(*FILL_COLUMNS).withColumn("batch_id", F.lit(batch_id)), batch_id)

    def replace(self, rows: DataFrame, batch_id: str = "merged") -> None:
        self.table.replace(rows.select(*FILL_COLUMNS).withColumn("batch_id", F.lit(check_partition_value(batch_id))))


def write_validation_findings(store: LedgerStore, orders: DataFrame, fills: DataFrame, run_id: str) -> None:
    store.write_record("validation", run_id, validate.validation_findings(orders, fills))


def _repeated_run(store: LedgerStore, run_id: str) -> DataFrame:
    """No new rows.  Only runs begun by this store have validation findings, and only they are exported."""
    if files.exists(store.spark, store.record_path("validation", run_id)):
        store.export_run(run_id)
    return store.spark.createDataFrame([], LEDGER_SCHEMA)


def surveillance_run(
    store: LedgerStore,
    orders: DataFrame,
    fills: DataFrame,
    run_id: str,
    detected_at=None,
    window_seconds: float = 10.0,
    threshold: float = 0.10,
) -> DataFrame:
    """The batch cycle: validate, run every check, append the run, export its report.

    Invalid parameters stop the run before anything is written; validation
    findings are recorded but never stop it.  A run_id already in the ledger
    adds nothing and returns no rows; exports that a stop left out are completed
    if the run is this store's own.
    """
    incidents = surveillance_incidents(orders, fills, window_seconds, threshold)
    check_partition_value(run_id)
    if store.has_run(run_id):
        return _repeated_run(store, run_id)
    write_validation_findings(store, orders, fills, run_id)
    added = append_run(store, incidents, run_id, detected_at)
    store.export_run(run_id)
    return added


def land_fill_feed(fill_store: FillStore, raw_feed: DataFrame, quarantine_root: str, batch_id: str | None = None) -> DataFrame:
    """Validate the raw feed, quarantine invalid messages, insert new trades.

    New trades are trade_ids absent from the store; the lowest valid msg_seq
    wins.  The batch id defaults to one made from the feed's content, so landing
    the same feed again publishes nothing new.  Returns the trades this call added.
    """
    spark = fill_store.spark
    batch_id = check_partition_value(batch_id or feed_batch_id(raw_feed))
    landed = fill_store.table.has_partition(batch_id)
    if landed and files.exists(spark, quarantine_path(quarantine_root, batch_id)):
        return spark.createDataFrame([], FILL_SCHEMA)
    checked = written(feed_ops.checked_feed(raw_feed), "checked-feed")
    quarantine_batch(spark, checked, quarantine_root, batch_id)
    if landed:
        return spark.createDataFrame([], FILL_SCHEMA)
    valid = feed_ops.valid_messages(checked)
    trades = feed_ops.new_trades(valid, fill_store.read())
    if not fill_store.insert(trades, batch_id):
        return spark.createDataFrame([], FILL_SCHEMA)
    return fill_store.read_batch(batch_id)


def merge_fill_corrections(fill_store: FillStore, raw_feed: DataFrame, quarantine_root: str) -> DataFrame:
    """Upsert the latest valid message of every trade into the store as a new version."""
    checked = written(feed_ops.checked_feed(raw_feed), "checked-feed")
    quarantine_batch(fill_store.spark, checked, quarantine_root, feed_batch_id(raw_feed))
    valid = feed_ops.valid_messages(checked)
    merged = feed_ops.merge_corrections(fill_store.read(), valid)
    fill_store.replace(merged)
    return fill_store.read()


def feed_batch_id(raw_feed: DataFrame) -> str:
    """A feed's batch id: its row count and a hash of all its rows, in any order."""
    row = F.xxhash64(*raw_feed.columns).cast("decimal(38,0)")
    count, total = raw_feed.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"feed-{count}-{int(total or 0) % 2**64:016x}"


def quarantine_path(quarantine_root: str, batch_id: str) -> str:
    return f"{quarantine_root.rstrip('/')}/batch_id={check_partition_value(batch_id)}"


def quarantine_batch(spark: SparkSession, checked: DataFrame, quarantine_root: str, batch_id: str) -> str:
    """Write the invalid ones of a feed's checked messages with reasons, once per batch."""
    root = quarantine_root.rstrip("/")
    target = quarantine_path(root, batch_id)
    if not files.exists(spark, target):
        staging = f"{root}/_staging/{batch_id}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
        feed_ops.invalid_messages(checked).write.mode("errorifexists").parquet(staging)
        if not files.rename(spark, staging, target):
            files.remove_own(spark, staging)
    return target


def feed_to_ledger_run(
    store: LedgerStore,
    fill_store: FillStore,
    orders: DataFrame,
    raw_feed: DataFrame,
    quarantine_root: str,
    run_id: str,
    detected_at=None,
    window_seconds: float = 10.0,
    threshold: float = 0.10,
) -> DataFrame:
    """Land the feed into the fills store, then run the full cycle on the result."""
    surveillance_incidents(orders, fill_store.read(), window_seconds, threshold)
    if store.has_run(run_id):
        return _repeated_run(store, run_id)
    land_fill_feed(fill_store, raw_feed, quarantine_root)
    return surveillance_run(store, orders, fill_store.read(), run_id, detected_at, window_seconds, threshold)


def backfill_run_id(day: dt.date) -> str:
    return f"bf-{day:%Y%m%d}"


def surveillance_backfill(
    store: LedgerStore,
    orders: DataFrame,
    fills: DataFrame,
    first_date,
    last_date,
    detected_at=None,
    window_seconds: float = 10.0,
    threshold: float = 0.10,
) -> DataFrame:
    """Daily runs for every date of a range, each appended as its own ledger run.

    All dates are computed in one distributed pass (incidents tagged with
    their date), numbered date by date after the ledger's highest ID, staged
    together, and then published date by date.  Dates whose run already exists
    are skipped, so a restart resumes at the first date not yet written.
    """
    spark = store.spark
    first, last = date_of(first_date), date_of(last_date)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    existing = store.existing_runs([backfill_run_id(d) for d in days])
    pending = [d for d in days if backfill_run_id(d) not in existing]
    if not pending:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    when = utc_timestamp(detected_at) if detected_at is not None else dt.datetime.now(dt.timezone.utc)
    tagged = dated_incidents(orders, fills, window_seconds, threshold).where(F.col("incident_date").isin(*pending))
    numbered = with_global_position(
        tagged, numbering_order([F.col("incident_date").asc()]), "violation_id", start=store.max_id() + 1
    )
    from fillwatch.functions.timeutil import timestamp_literal

    entries = numbered.select(
        "violation_id",
        *INCIDENT_COLUMNS,
        timestamp_literal(when).alias("detected_at"),
        F.concat(F.lit("bf-"), F.date_format("incident_date", "yyyyMMdd")).alias("run_id"),
    )
    staging = f"{store.root}/_staging/backfill-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    entries.write.mode("errorifexists").partitionBy("run_id").parquet(staging)
    added = []
    for day in pending:
        run_id = backfill_run_id(day)
        part = f"{staging}/run_id={run_id}"
        if files.exists(spark, part) and store.table.publish(part, run_id):
            added.append(run_id)
    files.remove_own(spark, staging)
    if not added:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return store.read().where(F.col("run_id").isin(*added)).select(*LEDGER_COLUMNS)


def ledger_recheck(ledger: DataFrame, orders: DataFrame, fills: DataFrame, run_id: str, trade_date) -> DataFrame:
    """Findings whose stored count in a daily run differs from a fresh recomputation.

    Both sides are tagged and counted in one grouped aggregate (NULLs group as
    equal), instead of a null-safe outer join.
    """
    key = ["incident_type", "account_id", "symbol", "order_id", "trade_id", "violation_details"]
    stored = ledger.where(F.col("run_id") == run_id).select(*key, "violation_id", F.lit(1).alias("_stored"))
    fresh = daily_surveillance_run(orders, fills, trade_date).select(
        *key, F.lit(None).cast("bigint").alias("violation_id"), F.lit(0).alias("_stored")
    )
    counted = stored.unionByName(fresh).groupBy(*key).agg(
        F.count_distinct(F.when(F.col("_stored") == 1, F.col("violation_id"))).alias("stored_count"),
        F.count(F.when(F.col("_stored") == 0, 1)).alias("recomputed_count"),
    )
    return counted.where(F.col("stored_count") != F.col("recomputed_count"))


def compact_ledger(store: LedgerStore) -> DataFrame:
    """Rewrite the ledger without rows written twice, swapping it in as one unit."""
    from fillwatch.operators.ledger_views import ledger_compacted

    compacted = ledger_compacted(store.read())
    store.replace(compacted)
    return store.read()


STATE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("total_executed_quantity", T.LongType()),
        T.StructField("priced_fill_count", T.LongType()),
        T.StructField("applied_batch", T.StringType()),
    ]
)

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("executed_quantity", T.LongType()),
        T.StructField("priced_fills", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

APPLIED_SCHEMA = T.StructType(
    list(FILL_SCHEMA.fields) + [T.StructField("executed_on", T.DateType()), T.StructField("batch_id", T.StringType())]
)


class ReconciliationState:
    """A stored per-order reconciliation state, kept current by merging fill batches.

    ``state`` holds one row per order with its first total, ``applied`` every
    fill row already counted and ``deltas`` what each batch changes per order,
    both with one partition per batch.  A merge records the batch's new rows,
    then their delta; totals are summed on reading.  Applied fills are filed by
    execution date, which repeated rows share, so a batch is compared with the
    dates it touches alone.  So a merge reads and writes little more than what
    it changes, a restart between the two steps finishes it, and a batch
    merged before changes nothing, however many came after it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = VersionedTable(spark, f"{self.root}/state", STATE_SCHEMA, "applied_batch")
        self.applied = VersionedTable(spark, f"{self.root}/applied", APPLIED_SCHEMA, "batch_id", filed_by="executed_on")
        self.deltas = VersionedTable(spark, f"{self.root}/deltas", DELTA_SCHEMA, "batch_id")

    def build(self, orders: DataFrame, fills: DataFrame, batch_id: str = "initial") -> None:
        """Initial state from all orders and a first set of fills."""
        if self.state.current_path() is not None:
            return
        self._apply(fills.select(*FILL_COLUMNS).distinct(), batch_id)
        totals = reconcile.order_totals(orders, self.applied.read_partition(batch_id).select(*FILL_COLUMNS))
        self.state.replace(totals.withColumn("applied_batch", F.lit(batch_id)))

    def _apply(self, rows: DataFrame, batch_id: str) -> None:
        dated = rows.withColumn("executed_on", utc_date(F.col("execution_timestamp")))
        self.applied.append_partition(dated.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def applied_near(self, batch: DataFrame) -> DataFrame:
        """The fills counted so far on the execution dates of ``batch`` (no date being one of them)."""
        days = [row[0] for row in batch.select(utc_date(F.col("execution_timestamp"))).distinct().collect()]
        same_day = F.col("executed_on").isin([day for day in days if day is not None])
        if None in days:
            same_day = same_day | F.col("executed_on").isNull()
        return self.applied.read().where(same_day).select(*FILL_COLUMNS)

    def read_totals(self) -> DataFrame:
        changes = self.deltas.read().groupBy("order_id").agg(
            F.sum("executed_quantity").alias("_sum"), F.sum("priced_fills").alias("_priced"))
        added = lambda column, change: (F.col(column) + F.coalesce(F.col(change), F.lit(0))).cast("bigint").alias(column)
        return self.state.read().join(changes, "order_id", "left").select(
            "order_id", "account_id", "symbol", "order_quantity",
            added("total_executed_quantity", "_sum"), added("priced_fill_count", "_priced"),
        )

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Count a batch's fill rows not counted before."""
        if self.deltas.has_partition(batch_id) or self.state.has_partition(batch_id):
            return
        if not self.applied.has_partition(batch_id):
            known = self.applied_near(batch)
            condition = [batch[c].eqNullSafe(known[c]) for c in FILL_COLUMNS]
            fresh = batch.select(*FILL_COLUMNS).distinct().join(known, condition, "left_anti")
            self._apply(fresh, batch_id)
        changes = reconcile.fill_totals(self.applied.read_partition(batch_id).select(*FILL_COLUMNS))
        self.deltas.append_partition(
            changes.select(
                "order_id", F.col("_sum").cast("bigint").alias("executed_quantity"),
                F.col("_priced_fills").cast("bigint").alias("priced_fills"), F.lit(batch_id).alias("batch_id"),
            ),
            batch_id,
        )

    def status(self) -> DataFrame:
        return reconcile.status_from_totals(self.read_totals()).select(
            *reconcile.ORDER_KEY, "total_executed_quantity", "quantity_drift", "reconciliation_status"
        )
