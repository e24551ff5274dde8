"""The incident projection every surveillance rule returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwatch.schemas import (
    DROPPED_FILL_BREAK,
    INCIDENT_COLUMNS,
    OFF_MARKET_PRICE_SPIKE,
    VOLUME_DRIFT_MISMATCH,
    WASH_TRADE_DETECTED,
)


def incident_columns(
    *,
    incident_type: Column,
    severity: Column,
    account_id: Column,
    symbol: Column,
    order_id: Column,
    trade_id: Column,
    details: Column,
) -> list[Column]:
    return [
        incident_type.alias("incident_type"),
        severity.alias("severity"),
        account_id.alias("account_id"),
        symbol.alias("symbol"),
        order_id.alias("order_id"),
        trade_id.alias("trade_id"),
        details.alias("violation_details"),
    ]


def check_rank(incident_type: Column) -> Column:
    """Numbering order of the checks in a cycle: reconciliation, wash, price."""
    return (
        F.when(incident_type.isin(DROPPED_FILL_BREAK, VOLUME_DRIFT_MISMATCH), F.lit(0))
        .when(incident_type == WASH_TRADE_DETECTED, F.lit(1))
        .when(incident_type == OFF_MARKET_PRICE_SPIKE, F.lit(2))
        .otherwise(F.lit(3))
    )


def select_incidents(df: DataFrame) -> DataFrame:
    return df.select(*INCIDENT_COLUMNS)
