"""Compliance cases: findings that share orders or trades, directly or through others, in one bundle.

A case is a connected component of the graph whose nodes are orders and trades
and whose links are findings.  It gathers what the ledger recorded in earlier
runs and what the current cycle finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.functions.text import named_ids
from fillwatch.operators.graph import connected_components
from fillwatch.plans.store import VersionedTable
from fillwatch.schemas import INCIDENT_COLUMNS, LEDGER_SCHEMA
from fillwatch.session import checkpoint_root

LEDGER, CURRENT = "ledger", "current"
# Orders sort before trades, so the smallest name in a case is an order where it has one.
ORDER_PREFIX, TRADE_PREFIX = "order:", "trade:"
CASE_FINDING_SCHEMA = T.StructType(
    [*[T.StructField(name, T.StringType()) for name in ("case_id", "named_after", "source")], *LEDGER_SCHEMA.fields]
)


def findings_by_case(ledger: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every finding that names an order or a trade, with the ``case_id`` it belongs to.

    Ledger rows count once per ``violation_id``, incidents once per row; a
    finding that both know appears as two.  A case is named after its smallest
    order, or its smallest trade if it has no order.

    Plan shape: a finding links its first name with its other ones, so it adds
    at most three links, whatever the size of its case.  Findings are stored
    before the search, for they are read again to be assigned.
    """
    checkpoint_root(ledger.sparkSession)
    recorded = ledger.select(*LEDGER_SCHEMA.fieldNames()).dropDuplicates(["violation_id"]).withColumn("source", F.lit(LEDGER))
    current = incidents.select(*INCIDENT_COLUMNS).withColumn("source", F.lit(CURRENT))
    names = F.concat(
        F.transform(F.coalesce(named_ids("order_id"), F.array()), lambda part: F.concat(F.lit(ORDER_PREFIX), part)),
        F.transform(F.coalesce(named_ids("trade_id"), F.array()), lambda part: F.concat(F.lit(TRADE_PREFIX), part)),
    )
    findings = (
        recorded.unionByName(current, allowMissingColumns=True)
        .withColumn("_names", names)
        .where(F.size("_names") > 0)
        .withColumn("_first", F.col("_names")[0])
        .checkpoint(eager=True)
    )
    links = findings.select(F.col("_first").alias("src"), F.explode("_names").alias("dst"))
    components = connected_components(links).withColumnRenamed("node", "_first")
    smallest = F.coalesce("component", "_first")  # a finding with one name that nothing else names has no links
    return findings.join(components, "_first", "left").select(
        F.substring(smallest, len(ORDER_PREFIX) + 1, 1 << 30).alias("case_id"),
        F.when(smallest.startswith(ORDER_PREFIX), F.lit("order")).otherwise(F.lit("trade")).alias("named_after"),
        "source",
        *LEDGER_SCHEMA.fieldNames(),
    )


def compliance_cases(findings: DataFrame) -> DataFrame:
    """One row per case: findings of either source, orders, incident types, accounts and first detection."""
    keys = ["case_id", "named_after"]
    orders = (
        findings.select(*keys, F.explode(named_ids("order_id")).alias("order"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("order_count"))
    )
    cases = findings.groupBy(*keys).agg(
        F.count_if(F.col("source") == LEDGER).alias("ledger_count"),
        F.count_if(F.col("source") == CURRENT).alias("current_count"),
        F.array_sort(F.collect_set("incident_type")).alias("incident_types"),
        F.array_sort(F.collect_set("account_id")).alias("account_ids"),
        F.min("detected_at").alias("first_detected_at"),
    )
    return cases.join(orders, keys, "left").select(
        "case_id",
        "ledger_count",
        "current_count",
        F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        "incident_types",
        "account_ids",
        "first_detected_at",
    )


class CaseStore:
    """Which case each finding belongs to; an update replaces the whole assignment as one unit."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/cases", CASE_FINDING_SCHEMA, "source")

    def assign(self, findings: DataFrame) -> None:
        self.table.replace(findings)

    def read(self) -> DataFrame:
        """Every assigned finding with its case."""
        return self.table.read()
