"""fillwatch: trade surveillance and order-to-fill reconciliation on Apache Spark.

Checks orders and fills for dropped fills, volume drift, wash trades and
off-market prices, records findings in an append-only audit ledger, and
reports on the ledger.  Every check is a DataFrame transformation built from
Spark's own operators.
"""

__version__ = "0.1.0"
