"""Reports over the audit ledger: summaries, trends, recurrence and sampling.

A finding's identity is its ``violation_id``; rows written twice share it.
Counts of findings therefore count distinct IDs, while row counts include the
repeats.  Text compares exactly and NULL groups as its own value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import utc_date, utc_text
from fillwatch.schemas import LEDGER_COLUMNS

FINDING_KEY = ["incident_type", "account_id", "symbol", "order_id", "trade_id"]
REPORT_COLUMNS = ["violation_id", "incident_type", "severity", "account_id", "symbol", "violation_details"]


def audit_report(ledger: DataFrame) -> DataFrame:
    """The six-column compliance view of every ledger row."""
    return ledger.select(*REPORT_COLUMNS)


def audit_log_lines(ledger: DataFrame) -> DataFrame:
    """One WARNING log line per ledger row, stamped with its detection time in UTC."""

    def text(c: str):
        return F.coalesce(F.col(c), F.lit("None"))

    when = F.coalesce(utc_text(F.col("detected_at"), "yyyy-MM-dd HH:mm:ss,SSS"), F.lit("None"))
    line = F.concat(
        when,
        F.lit(" | [WARNING] | ["),
        text("severity"),
        F.lit("] "),
        text("incident_type"),
        F.lit(" | Account: "),
        text("account_id"),
        F.lit(" | Details: "),
        text("violation_details"),
    )
    return ledger.select("violation_id", "run_id", line.alias("line"))


def severity_summary(ledger: DataFrame) -> DataFrame:
    """Rows and distinct findings per run and stored severity."""
    return ledger.groupBy("run_id", "severity").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("violation_id").alias("finding_count")
    )


def distinct_findings(ledger: DataFrame) -> DataFrame:
    """Findings recurring across runs collapsed to first and last sighting."""
    return ledger.groupBy(*FINDING_KEY).agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct("violation_id").alias("id_count"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )


def new_findings_between_runs(ledger: DataFrame, prev_run: str, curr_run: str) -> DataFrame:
    """Findings recorded under ``curr_run`` that ``prev_run`` did not record."""
    current = (
        ledger.where(F.col("run_id") == curr_run)
        .groupBy(*FINDING_KEY)
        .agg(F.count_distinct("severity").alias("severity_count"))
    )
    previous = ledger.where(F.col("run_id") == prev_run).select(*FINDING_KEY).distinct()
    condition = [current[c].eqNullSafe(previous[c]) for c in FINDING_KEY]
    return current.join(previous, condition, "left_anti").select(*FINDING_KEY, "severity_count")


def latest_runs(ledger: DataFrame, count: int = 2) -> list[str]:
    """The ``count`` most recent run IDs by detection time (a tiny result)."""
    rows = (
        ledger.groupBy("run_id")
        .agg(F.max("detected_at").alias("_last"))
        .orderBy(F.col("_last").desc(), F.col("run_id").desc())
        .limit(count)
        .collect()
    )
    return [r["run_id"] for r in reversed(rows)]


def repeat_offender_accounts(ledger: DataFrame, min_runs: int = 3) -> DataFrame:
    """Accounts with findings in at least ``min_runs`` separate runs."""
    return (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("violation_id").alias("finding_count"),
            F.count_distinct(F.when(F.col("severity") == "CRITICAL", F.col("violation_id"))).alias("critical_count"),
        )
        .where(F.col("run_count") >= min_runs)
    )


def ledger_counts_by_day(ledger: DataFrame) -> DataFrame:
    """Distinct findings per UTC detection date and incident type."""
    return ledger.groupBy(utc_date(F.col("detected_at")).alias("detected_date"), "incident_type").agg(
        F.count_distinct("violation_id").alias("finding_count")
    )


def ledger_run_summary(ledger: DataFrame) -> DataFrame:
    """Per run: rows, findings, ID range, detection range, and whether the IDs are unbroken."""
    summary = ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("violation_id").alias("id_count"),
        F.min("violation_id").alias("min_id"),
        F.max("violation_id").alias("max_id"),
        F.min("detected_at").alias("first_detected_at"),
        F.max("detected_at").alias("last_detected_at"),
    )
    contiguous = F.coalesce(F.col("max_id") - F.col("min_id") + 1 == F.col("id_count"), F.lit(False))
    return summary.withColumn("contiguous", contiguous)


def ledger_compacted(ledger: DataFrame) -> DataFrame:
    """The ledger without rows written twice: one row per distinct row."""
    return ledger.select(*LEDGER_COLUMNS).distinct()


SAMPLE_COLUMNS = [
    "violation_id",
    "run_id",
    "incident_type",
    "severity",
    "account_id",
    "symbol",
    "order_id",
    "trade_id",
    "violation_details",
]


def incident_review_sample(ledger: DataFrame, seed: int, per_group: int = 25) -> DataFrame:
    """A reproducible review sample of up to ``per_group`` findings per run and type.

    Each finding gets a pseudo-random key from a hash of the seed and its ID,
    so the choice is uniform within a group and independent of partitioning.
    The top-k filter on a row number lets Spark keep only ``per_group`` rows
    per group in each task before the shuffle, so a huge group never travels
    whole.
    """
    # Of several rows with one ID, the least by all columns stands for it, on any layout of the data.
    others = sorted(set(ledger.columns) - {"violation_id"})
    findings = ledger.groupBy("violation_id").agg(F.min(F.struct(*others)).alias("_row")).select("violation_id", "_row.*").select(*SAMPLE_COLUMNS)
    key = F.xxhash64(F.lit(int(seed)), F.col("violation_id"))
    order = Window.partitionBy("run_id", "incident_type").orderBy(key, F.col("violation_id"))
    return (
        findings.withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") <= per_group)
        .select(*SAMPLE_COLUMNS)
    )
