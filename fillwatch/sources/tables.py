"""Readers that bring stored tables into the fixed schemas.

Columns are matched by name and cast to the schema's types; values pass
through unchanged (no trimming, case change, de-duplication or filtering).
A missing schema column is an error rather than a silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwatch.schemas import FEED_SCHEMA, FILL_SCHEMA, LEDGER_SCHEMA, ORDER_SCHEMA, ORDER_UPDATE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types.

    Timestamps without a zone are read as UTC wall-clock times.
    """
    present = {name.lower(): name for name in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        source = df[present[field.name.lower()]]
        source_type = df.schema[present[field.name.lower()]].dataType
        if isinstance(field.dataType, T.TimestampType) and isinstance(source_type, T.TimestampNTZType):
            source = F.convert_timezone(F.lit("UTC"), F.current_timezone(), source).cast(T.TimestampType())
        columns.append(source.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def load_parent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent orders in the seven-column order schema."""
    return conform(read_table(spark, tables_dir, "parent_orders"), ORDER_SCHEMA, "parent_orders")


def load_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills in the eight-column fill schema."""
    return conform(read_table(spark, tables_dir, "fills"), FILL_SCHEMA, "fills")


def load_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fill-feed messages, trade fields still text."""
    return conform(read_table(spark, tables_dir, "fill_feed"), FEED_SCHEMA, "fill_feed")


def load_audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored audit ledger in the ten-column ledger schema."""
    return conform(read_table(spark, tables_dir, "audit_ledger"), LEDGER_SCHEMA, "audit_ledger")


def load_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order desk's log of placements, amendments and cancellations."""
    return conform(read_table(spark, tables_dir, "order_updates"), ORDER_UPDATE_SCHEMA, "order_updates")
