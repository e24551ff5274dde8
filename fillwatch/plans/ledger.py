"""The audit ledger: numbering findings, appending runs, exporting reports.

The ledger is append-only.  Each surveillance run is one ``run_id`` partition,
published atomically; appending a run that is already present adds nothing, so
a retried or restarted run never writes its findings twice.  Findings of a run
are numbered after the ledger's highest ``violation_id``, in a fixed order:
reconciliation breaks, then wash trades, then off-market prices, each by
``order_id`` and then ``trade_id`` (NULL first).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import timestamp_literal, utc_timestamp
from fillwatch.operators.incidents import check_rank
from fillwatch.operators.ledger_views import audit_log_lines, audit_report
from fillwatch.operators.ordering import with_global_position
from fillwatch.plans.store import VersionedTable, check_partition_value
from fillwatch.schemas import INCIDENT_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA
from fillwatch.sources import files


def numbering_order(extra_first: list | None = None) -> list:
    """Check, order_id, trade_id (NULL first); remaining columns only break ties."""
    return [
        *(extra_first or []),
        check_rank(F.col("incident_type")).asc(),
        F.col("order_id").asc_nulls_first(),
        F.col("trade_id").asc_nulls_first(),
        F.col("violation_details").asc_nulls_first(),
        F.col("account_id").asc_nulls_first(),
        F.col("symbol").asc_nulls_first(),
        F.col("incident_type").asc_nulls_first(),
        F.col("severity").asc_nulls_first(),
    ]


def ledger_entries(incidents: DataFrame, after_id: int, run_id: str, detected_at) -> DataFrame:
    """Number incidents ``after_id + 1 ...`` in ledger order and stamp run and time."""
    stamped = incidents.select(*INCIDENT_COLUMNS)
    numbered = with_global_position(stamped, numbering_order(), "violation_id", start=after_id + 1)
    return numbered.select(
        "violation_id",
        *INCIDENT_COLUMNS,
        timestamp_literal(detected_at).alias("detected_at"),
        F.lit(run_id).alias("run_id"),
    )


def max_violation_id(ledger: DataFrame) -> int:
    value = ledger.agg(F.max("violation_id")).first()[0]
    return int(value) if value is not None else 0


class LedgerStore:
    """An append-only ledger kept as a versioned table partitioned by run."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/ledger", LEDGER_SCHEMA, "run_id", base)

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, ledger: DataFrame) -> "LedgerStore":
        """A store that starts from an existing audit ledger, read in place (never copied)."""
        return cls(spark, root, base=ledger.select(*LEDGER_COLUMNS))

    def read(self) -> DataFrame:
        return self.table.read()

    def has_run(self, run_id: str) -> bool:
        return self.table.has_partition(run_id)

    def existing_runs(self, run_ids) -> set[str]:
        """The run IDs among ``run_ids`` that the ledger already holds (one check for all)."""
        return self.table.existing_partitions(run_ids)

    def read_run(self, run_id: str) -> DataFrame:
        return self.table.read_partition(run_id)

    def max_id(self) -> int:
        return max_violation_id(self.read())

    def append(self, entries: DataFrame, run_id: str) -> bool:
        """Publish one run's rows as a unit; False when the run was already there."""
        return self.table.append_partition(entries.select(*LEDGER_COLUMNS), run_id)

    def replace(self, ledger: DataFrame) -> None:
        """Swap in a rewritten ledger (e.g. compacted) as one unit."""
        self.table.replace(ledger.select(*LEDGER_COLUMNS))

    # -- per-run records beside the ledger ------------------------------------
    def record_path(self, kind: str, run_id: str) -> str:
        return f"{self.root}/{kind}/run_id={check_partition_value(run_id)}"

    def write_record(self, kind: str, run_id: str, df: DataFrame, fmt: str = "parquet") -> bool:
        """Write a run's side output (validation findings, report, log) once."""
        target = self.record_path(kind, run_id)
        if files.exists(self.spark, target):
            return False
        staging = f"{self.root}/_staging/{kind}-{run_id}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
        writer = df.write.mode("errorifexists")
        if fmt == "text":
            writer.text(staging)
        else:
            writer.parquet(staging)
        if not files.rename(self.spark, staging, target):
            files.remove_own(self.spark, staging)
            return False
        return True

    def export_run(self, run_id: str) -> None:
        """The six-column report and the audit log lines of one run."""
        rows = self.read_run(run_id)
        self.write_record("reports", run_id, audit_report(rows))
        self.write_record("audit_log", run_id, audit_log_lines(rows).select("line"), fmt="text")


def append_run(store: LedgerStore, incidents: DataFrame, run_id: str, detected_at=None) -> DataFrame:
    """Number a run's incidents after the ledger's highest ID and append them once.

    Returns the rows this call added (empty when the run was already present).
    """
    check_partition_value(run_id)
    if store.has_run(run_id):
        return store.spark.createDataFrame([], LEDGER_SCHEMA)
    when = utc_timestamp(detected_at) if detected_at is not None else dt.datetime.now(dt.timezone.utc)
    entries = ledger_entries(incidents, store.max_id(), run_id, when)
    if not store.append(entries, run_id):
        return store.spark.createDataFrame([], LEDGER_SCHEMA)
    return store.read_run(run_id)


def export_audit_log(ledger: DataFrame, path: str) -> None:
    """Write audit log lines as text files, one folder per run_id."""
    audit_log_lines(ledger).select("run_id", "line").write.mode("errorifexists").partitionBy("run_id").text(path)
