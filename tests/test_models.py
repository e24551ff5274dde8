"""Models: planted anomalies rank first, hold-out AUC beats chance, planted groups separate."""

from __future__ import annotations

from builders import fills, orders
from fillwatch.operators import models
from fillwatch.plans import jobs
from fillwatch.sources.tables import load_order_updates


def test_planted_anomalies_score_highest(spark):
    # Made-up fills: steady prices and sizes, plus three planted outliers.
    order_rows, fill_rows = [], []
    for i in range(120):
        order_rows.append((f"O{i}", f"A{i % 4}", "S", "BUY", 100, 50.0, i * 60))
        fill_rows.append((f"T{i}", f"O{i}", f"A{i % 4}", "S", "BUY", 100 + (i % 7), 50.0 + (i % 5) * 0.1, i * 60 + 1 + (i % 3)))
    fill_rows[10] = ("T10", "O10", "A2", "S", "BUY", 100, 95.0, 601)  # price far off
    fill_rows[20] = ("T20", "O20", "A0", "S", "BUY", 90000, 50.0, 1201)  # size far off
    fill_rows[30] = ("T30", "O30", "A2", "S", "BUY", 100, 50.0, 1800 + 7200)  # two hours late
    scored = models.fill_anomaly_scores(orders(spark, order_rows), fills(spark, fill_rows))
    top = [r["trade_id"] for r in scored.orderBy("anomaly_score", ascending=False).limit(3).collect()]
    assert set(top) == {"T10", "T20", "T30"}
    assert scored.count() == 120


def test_risk_model_learns_a_planted_pattern_on_later_dates(spark):
    # Made-up orders over ten days: two accounts never get filled, the rest always do.
    order_rows, fill_rows = [], []
    for day in range(10):
        for i in range(40):
            oid = f"O{day}-{i}"
            account = f"A{i % 8}"
            t = day * 86_400 + 3_600 + i * 60
            order_rows.append((oid, account, f"S{i % 5}", "BUY", 100, 10.0, t))
            if account not in ("A0", "A1"):
                fill_rows.append((f"T{oid}", oid, account, f"S{i % 5}", "BUY", 100, 10.0, t + 1))
    scored, auc = models.dropped_fill_risk_model(orders(spark, order_rows), fills(spark, fill_rows))
    assert auc > 0.95
    later_days = {r["order_timestamp"].date() for r in scored.collect()}
    assert len(later_days) == 4
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString()  # orders are matched with fills once, not on every read


def test_risk_model_on_stored_tables_beats_chance_and_flags_bad_quantities(spark, sf001):
    # In the stored tables, how an order was routed and a non-positive quantity
    # bear on whether it is filled; account and symbol say little.
    scored, auc = models.dropped_fill_risk_model(*jobs._inputs(spark, sf001), load_order_updates(spark, sf001))
    assert auc > 0.75
    assert scored.where("risk < 0 or risk > 1").count() == 0
    bad = scored.where("order_quantity <= 0").agg({"risk": "avg"}).first()[0]
    good = scored.where("order_quantity > 0").agg({"risk": "avg"}).first()[0]
    assert bad > 2 * good


def test_planted_account_groups_fall_into_different_clusters(spark):
    order_rows, fill_rows = [], []
    for a in range(6):  # quiet accounts: small, fully filled orders
        for i in range(5):
            oid = f"Q{a}-{i}"
            order_rows.append((oid, f"QUIET{a}", "S", "BUY", 10, 5.0, a * 1000 + i * 100))
            fill_rows.append((f"T{oid}", oid, f"QUIET{a}", "S", "BUY", 10, 5.0, a * 1000 + i * 100 + 1))
    for a in range(6):  # busy accounts: many large orders, half never filled
        for i in range(40):
            oid = f"B{a}-{i}"
            order_rows.append((oid, f"BUSY{a}", f"S{i % 9}", "SELL", 50000, 500.0, 50000 + a * 5000 + i * 30))
            if i % 2:
                fill_rows.append((f"T{oid}", oid, f"BUSY{a}", f"S{i % 9}", "SELL", 50000, 500.0, 50000 + a * 5000 + i * 30))
    o, f = orders(spark, order_rows), fills(spark, fill_rows)
    empty_ledger = spark.createDataFrame([], "violation_id bigint, account_id string, run_id string")
    empty_incidents = spark.createDataFrame([], "account_id string, incident_type string, incidents bigint")
    profiles = models.account_profiles(o, f, empty_ledger, empty_incidents)
    clustered = models.account_behavior_clusters(profiles, k=2)
    assert "Join" not in clustered._jdf.queryExecution().optimizedPlan().toString()  # profiles are worked out once, not on every read
    clusters = {r["account_id"]: r["cluster"] for r in clustered.collect()}
    quiet = {clusters[f"QUIET{a}"] for a in range(6)}
    busy = {clusters[f"BUSY{a}"] for a in range(6)}
    assert len(quiet) == 1 and len(busy) == 1 and quiet != busy
