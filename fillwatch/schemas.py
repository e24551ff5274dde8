"""Fixed table schemas of the surveillance data model.

Orders and fills are the two inputs of every check; the ledger records the
findings.  An incident is a ledger row before it gets an ID, a detection time
and a run.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(15, 2)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("limit_price", PRICE),
        T.StructField("order_timestamp", T.TimestampType()),
    ]
)

FILL_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("executed_quantity", T.LongType()),
        T.StructField("execution_price", PRICE),
        T.StructField("execution_timestamp", T.TimestampType()),
    ]
)

# The order desk's log; quantity and limit are set by NEW and AMEND, the routing columns by NEW.
ORDER_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("update_type", T.StringType()),
        T.StructField("update_time", T.TimestampType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_quantity", T.LongType()),
        T.StructField("limit_price", PRICE),
        T.StructField("venue", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("time_in_force", T.StringType()),
        T.StructField("route", T.StringType()),
    ]
)

# Raw gateway messages: every trade field is still text.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("executed_quantity", T.StringType()),
        T.StructField("execution_price", T.StringType()),
        T.StructField("execution_timestamp", T.StringType()),
    ]
)

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("incident_type", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("violation_details", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("violation_id", T.LongType())]
    + list(INCIDENT_SCHEMA.fields)
    + [
        T.StructField("detected_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)

ORDER_COLUMNS = ORDER_SCHEMA.fieldNames()
FILL_COLUMNS = FILL_SCHEMA.fieldNames()
FEED_COLUMNS = FEED_SCHEMA.fieldNames()
INCIDENT_COLUMNS = INCIDENT_SCHEMA.fieldNames()
LEDGER_COLUMNS = LEDGER_SCHEMA.fieldNames()

# Incident types, their severities, and the order in which a cycle numbers them.
DROPPED_FILL_BREAK = "DROPPED_FILL_BREAK"
VOLUME_DRIFT_MISMATCH = "VOLUME_DRIFT_MISMATCH"
WASH_TRADE_DETECTED = "WASH_TRADE_DETECTED"
OFF_MARKET_PRICE_SPIKE = "OFF_MARKET_PRICE_SPIKE"

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
SIDES = ("BUY", "SELL")

# Required (NOT NULL) columns of each input table; side is optional.
ORDER_REQUIRED = ["order_id", "account_id", "symbol", "order_quantity", "limit_price", "order_timestamp"]
FILL_REQUIRED = [
    "trade_id",
    "order_id",
    "account_id",
    "symbol",
    "executed_quantity",
    "execution_price",
    "execution_timestamp",
]
