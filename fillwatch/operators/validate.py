"""Table checks that report constraint violations instead of failing a load.

Parquet enforces no NOT NULL, CHECK, primary or foreign key, so each
constraint is a check that returns the offending rows; the caller decides
whether to stop.  Every check is one scan plus at most one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.schemas import FILL_COLUMNS, FILL_REQUIRED, ORDER_COLUMNS, ORDER_REQUIRED, SEVERITIES, SIDES


def missing_values(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """(table_name, record_id, column_name) for every NULL in a required column."""
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (
        df.select(F.col(key).alias("record_id"), nulls.alias("_nulls"))
        .where(F.size("_nulls") > 0)
        .select(F.lit(table).alias("table_name"), "record_id", F.explode("_nulls").alias("column_name"))
        .distinct()
    )


def missing_required_values(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """NULLs in the required columns of orders and fills."""
    return missing_values(orders, "parent_orders", "order_id", ORDER_REQUIRED).unionByName(
        missing_values(fills, "fills", "trade_id", FILL_REQUIRED)
    )


def invalid_domain_values(df: DataFrame, column: str, allowed, key: str, table: str | None = None) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed`` (exact text); NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    columns = [F.col(key).alias("record_id"), F.col(column)]
    if table is not None:
        columns.insert(0, F.lit(table).alias("table_name"))
    return bad.select(*columns).distinct()


def invalid_side_values(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Order and fill sides other than exactly BUY or SELL."""
    return invalid_domain_values(orders, "side", SIDES, "order_id", "parent_orders").unionByName(
        invalid_domain_values(fills, "side", SIDES, "trade_id", "fills")
    )


def invalid_severity_values(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose severity is not exactly LOW, MEDIUM, HIGH or CRITICAL."""
    return (
        ledger.where(F.col("severity").isNotNull() & ~F.col("severity").isin(*SEVERITIES))
        .select("violation_id", "severity")
        .distinct()
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row: all rows, and distinct rows.

    The first aggregate collapses exact repeats (map-side combined), the
    second counts per key, so no key's rows are ever gathered in one place.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_row_count"),
        )
        .where(F.col("row_count") > 1)
    )


def orphan_fills(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """Distinct fills whose non-NULL order_id matches no order."""
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull())
    return (
        fills.select(*FILL_COLUMNS)
        .where(F.col("order_id").isNotNull())
        .join(order_ids, "order_id", "left_anti")
        .select(*FILL_COLUMNS)
        .distinct()
    )


def validation_summary(orders: DataFrame, fills: DataFrame, ledger: DataFrame) -> DataFrame:
    """One violation count per table and check, zeros included."""

    def count_of(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violation_count"
        )

    def row_check_counts(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
        # Missing values and invalid sides from one scan and one de-duplication.
        counts = row_findings(df, table, key, required).agg(
            *[F.count(F.when(F.col("check_name") == c, 1)).alias(c) for c in ROW_CHECKS]
        )
        return counts.unpivot([], list(ROW_CHECKS), "check_name", "violation_count").select(
            F.lit(table).alias("table_name"), "check_name", "violation_count"
        )

    orders = orders.select(*ORDER_COLUMNS)
    fills = fills.select(*FILL_COLUMNS)
    parts = [
        row_check_counts(orders, "parent_orders", "order_id", ORDER_REQUIRED),
        count_of(duplicate_keys(orders, "order_id"), "parent_orders", "duplicate_key"),
        row_check_counts(fills, "fills", "trade_id", FILL_REQUIRED),
        count_of(duplicate_keys(fills, "trade_id"), "fills", "duplicate_key"),
        count_of(orphan_fills(orders, fills), "fills", "orphan"),
        count_of(invalid_severity_values(ledger), "audit_ledger", "invalid_severity"),
        count_of(duplicate_keys(ledger, "violation_id"), "audit_ledger", "duplicate_key"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Checks that row_findings reports, each judged on one row alone.
ROW_CHECKS = ("missing_required", "invalid_side")


def row_findings(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """Missing required values and invalid sides of every row, from one scan.

    Clean rows, which are most, are dropped by plain comparisons first.  Each
    other row yields its (check_name, detail) findings, so both row-level checks
    share one read of the table and one de-duplicating aggregate.
    """

    def finding(check: str, detail: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), detail.alias("detail"))

    faults = [(F.col(c).isNull(), finding("missing_required", F.lit(c))) for c in required]
    faults.append((F.col("side").isNotNull() & ~F.col("side").isin(*SIDES), finding("invalid_side", F.col("side"))))
    faulty = F.lit(False)
    for test, _ in faults:
        faulty = faulty | test
    found = F.array(*[F.when(test, details) for test, details in faults])
    return (
        df.where(faulty)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.explode(found).alias("_f"))
        .where(F.col("_f").isNotNull())
        .select("table_name", "record_id", "_f.check_name", "_f.detail")
        .distinct()
    )


def validation_findings(orders: DataFrame, fills: DataFrame) -> DataFrame:
    """All row-level findings of the input checks, in one table for a run's records."""
    rows = row_findings(orders, "parent_orders", "order_id", ORDER_REQUIRED).unionByName(
        row_findings(fills, "fills", "trade_id", FILL_REQUIRED)
    )
    dup_orders = duplicate_keys(orders.select(*ORDER_COLUMNS), "order_id").select(
        F.lit("parent_orders").alias("table_name"),
        F.col("order_id").alias("record_id"),
        F.lit("duplicate_key").alias("check_name"),
        F.format_string("%d rows, %d distinct", "row_count", "distinct_row_count").alias("detail"),
    )
    dup_fills = duplicate_keys(fills.select(*FILL_COLUMNS), "trade_id").select(
        F.lit("fills").alias("table_name"),
        F.col("trade_id").alias("record_id"),
        F.lit("duplicate_key").alias("check_name"),
        F.format_string("%d rows, %d distinct", "row_count", "distinct_row_count").alias("detail"),
    )
    orphans = orphan_fills(orders, fills).select(
        F.lit("fills").alias("table_name"),
        F.col("trade_id").alias("record_id"),
        F.lit("orphan").alias("check_name"),
        F.col("order_id").alias("detail"),
    )
    return rows.unionByName(dup_orders).unionByName(dup_fills).unionByName(orphans)
