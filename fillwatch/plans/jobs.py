"""Table-level jobs: each reads the stored tables of one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
working defaults, so a scheduler or notebook can run any job by name.  The
tables are ``parent_orders``, ``fills``, ``fill_feed``, ``audit_ledger`` and
``order_updates``, stored as ``<tables_dir>/<name>.parquet``.

Jobs that write (ledger runs, ingests, merges) work on stores created under the
session's shared work folder and seeded from the stored tables, which are never
modified; they return what they wrote, read back from the store.

Daily schedule used for defaults: the surveillance run of a trading date is
``sv-YYYYMMDD-01`` stamped at 21:30 UTC after the close, and the run after the
evening feed landing is ``sv-YYYYMMDD-02`` at 22:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwatch.functions.timeutil import date_of, duration_micros, utc_date
from fillwatch.operators import activity, front_running, ledger_views, order_log, order_sources, pricing, reconcile, spoofing, validate, wash, wash_counts
from fillwatch.plans import audit_trail, cases, cycle, ledger, revisions, runs, seals, trade_store
from fillwatch.session import work_dir
from fillwatch.sources import feed as feed_ops
from fillwatch.sources.tables import load_audit_ledger, load_fills, load_order_updates, load_parent_orders, load_raw_feed

DAILY_RUN_TIME = dt.time(21, 30)
FEED_RUN_TIME = dt.time(22, 0)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_parent_orders(spark, tables_dir), load_fills(spark, tables_dir)


def latest_trading_date(orders: DataFrame) -> dt.date:
    """The last UTC date on which an order was placed (one scalar)."""
    value = orders.agg(F.max(utc_date(F.col("order_timestamp")))).first()[0]
    return value or dt.datetime.now(dt.timezone.utc).date()


def _scheduled(orders: DataFrame, run_id, detected_at, sequence: int, at: dt.time):
    if run_id is not None and detected_at is not None:
        return run_id, detected_at
    day = latest_trading_date(orders)
    run_id = run_id or f"sv-{day:%Y%m%d}-{sequence:02d}"
    detected_at = detected_at or dt.datetime.combine(day, at, tzinfo=dt.timezone.utc)
    return run_id, detected_at


# -- loading and validation ------------------------------------------------------


def load_parent_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent orders in the fixed order schema, every row as stored."""
    return load_parent_orders(spark, tables_dir)


def load_fills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills in the fixed fill schema, every row as stored."""
    return load_fills(spark, tables_dir)


def missing_required_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.missing_required_values(*_inputs(spark, tables_dir))


def invalid_side_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.invalid_side_values(*_inputs(spark, tables_dir))


def invalid_severity_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.invalid_severity_values(load_audit_ledger(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.duplicate_keys(load_parent_orders(spark, tables_dir), "order_id")


def duplicate_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.duplicate_keys(load_fills(spark, tables_dir), "trade_id")


def duplicate_violation_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.duplicate_keys(load_audit_ledger(spark, tables_dir), "violation_id")


def orphan_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.orphan_fills(*_inputs(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, fills = _inputs(spark, tables_dir)
    return validate.validation_summary(orders, fills, load_audit_ledger(spark, tables_dir))


# -- reconciliation ----------------------------------------------------------------


def order_fill_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.order_fill_totals(*_inputs(spark, tables_dir))


def reconciliation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconciliation_status(*_inputs(spark, tables_dir))


def dropped_fill_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.dropped_fill_incidents(*_inputs(spark, tables_dir))


def volume_drift_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.volume_drift_incidents(*_inputs(spark, tables_dir))


def netted_to_zero_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.netted_to_zero_orders(*_inputs(spark, tables_dir))


def dropped_fills_with_grace(
    spark: SparkSession, tables_dir: str, as_of="2026-03-20T21:00:00Z", grace=dt.timedelta(hours=1)
) -> DataFrame:
    """Unfilled orders as of a cut-off, split into DROPPED and PENDING (grace period)."""
    orders, fills = _inputs(spark, tables_dir)
    return reconcile.dropped_fills_with_grace(orders, fills, as_of, duration_micros(grace))


def fill_rate_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.fill_rate_by_account(*_inputs(spark, tables_dir))


def reconciliation_summary_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconciliation_summary_by_symbol(*_inputs(spark, tables_dir))


def reconciliation_breaks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconciliation_breaks_by_day(*_inputs(spark, tables_dir))


def reconciliation_sessions(spark: SparkSession, tables_dir: str, gap=dt.timedelta(hours=1)) -> DataFrame:
    """Each order_id's events reconciled per session, split where they are more than ``gap`` apart."""
    return reconcile.reconciliation_sessions(*_inputs(spark, tables_dir), duration_micros(gap))


def reconciliation_state_merge(spark: SparkSession, tables_dir: str, cutoff="2026-03-20T00:00:00Z") -> DataFrame:
    """Build a stored state from fills before ``cutoff``, then merge the rest as one batch."""
    from fillwatch.functions.timeutil import timestamp_literal

    orders, fills = _inputs(spark, tables_dir)
    executed = F.col("execution_timestamp")
    before = executed < timestamp_literal(cutoff)
    state = runs.ReconciliationState(spark, work_dir(spark, "reconciliation-state"))
    state.build(orders, fills.where(before))
    state.merge(fills.where(executed.isNull() | ~before), "after-cutoff")
    return state.status()


# -- wash trades -------------------------------------------------------------------


def wash_trade_pairs(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash.wash_trade_pairs(load_fills(spark, tables_dir), window_seconds)


def wash_trade_incidents(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash.wash_trade_incidents(load_fills(spark, tables_dir), window_seconds)


def wash_trade_pairs_normalized(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash.wash_trade_pairs_normalized(load_fills(spark, tables_dir), window_seconds)


def wash_pairs_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wash_counts.wash_pairs_by_window(load_fills(spark, tables_dir))


def top_wash_accounts(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash_counts.top_wash_accounts(load_fills(spark, tables_dir), window_seconds)


def wash_episodes(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash_counts.wash_episodes(load_fills(spark, tables_dir), window_seconds)


def wash_pair_daily_counts(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    return wash_counts.wash_pair_daily_counts(load_fills(spark, tables_dir), window_seconds)


# -- prices ------------------------------------------------------------------------


def price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_deviation(*_inputs(spark, tables_dir))


def off_market_incidents(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    orders, fills = _inputs(spark, tables_dir)
    return pricing.off_market_incidents(orders, fills, threshold)


def off_market_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.off_market_by_threshold(*_inputs(spark, tables_dir))


def off_market_direction_summary(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    orders, fills = _inputs(spark, tables_dir)
    return pricing.off_market_direction_summary(orders, fills, threshold)


def price_deviation_quantiles_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_deviation_quantiles_by_symbol(*_inputs(spark, tables_dir))


def approx_deviation_quantiles_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.approx_deviation_quantiles_by_symbol(*_inputs(spark, tables_dir))


# -- order log ---------------------------------------------------------------------


def fills_outside_order_terms(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    """Fills before placement, after cancellation, above the quantity or away from the limit then in force."""
    return order_log.fills_outside_order_terms(load_order_updates(spark, tables_dir), load_fills(spark, tables_dir), threshold)


def order_amendment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct quantities and limits of every amended order, in sequence."""
    return order_log.order_amendment_history(load_order_updates(spark, tables_dir), load_parent_orders(spark, tables_dir))


def spoofing_alerts(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    """Unfilled orders cancelled right after their account traded the other side."""
    return spoofing.spoofing_alerts(load_order_updates(spark, tables_dir), load_fills(spark, tables_dir), window_seconds)


def front_running_alerts(spark: SparkSession, tables_dir: str, large_quantity: int = 5000, window=dt.timedelta(minutes=10)) -> DataFrame:
    """Accounts that traded just ahead of another account's large order and back at a gain after it."""
    orders, fills = _inputs(spark, tables_dir)
    return front_running.front_running_alerts(orders, fills, large_quantity, duration_micros(window) / 1e6)


def order_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every order's events to a new audit-trail store; return the stored trail."""
    store = audit_trail.AuditTrailStore(spark, work_dir(spark, "audit-trail"))
    updates, fills = load_order_updates(spark, tables_dir), load_fills(spark, tables_dir)
    store.write(audit_trail.order_audit_trail(updates, fills, load_audit_ledger(spark, tables_dir)))
    return store.read()


def order_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that the log or the order table lacks, or that they record differently."""
    return order_sources.order_source_reconciliation(load_order_updates(spark, tables_dir), *_inputs(spark, tables_dir))


def venue_execution_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-execution report per venue and order type."""
    return order_sources.venue_execution_quality(load_order_updates(spark, tables_dir), load_fills(spark, tables_dir))


# -- activity ----------------------------------------------------------------------


def order_fill_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.order_fill_latency(*_inputs(spark, tables_dir))


def order_vwap_slippage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.order_vwap_slippage(*_inputs(spark, tables_dir))


def symbol_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.symbol_daily_activity(load_fills(spark, tables_dir))


def net_position_by_account_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.net_position_by_account_day(load_fills(spark, tables_dir))


def fill_order_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.fill_order_mismatch(*_inputs(spark, tables_dir))


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.linked_account_groups(*_inputs(spark, tables_dir))


def linked_account_wash_pairs(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0) -> DataFrame:
    """Wash pairs across the accounts of each linked group (groups derived from orders and fills)."""
    orders, fills = _inputs(spark, tables_dir)
    return wash.linked_account_wash_pairs(fills, activity.linked_account_groups(orders, fills), window_seconds)


def approx_accounts_per_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_accounts_per_symbol_day(load_fills(spark, tables_dir))


def approx_top_accounts_by_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.approx_top_accounts_by_fills(load_fills(spark, tables_dir))


# -- surveillance cycle and ledger -------------------------------------------------


def surveillance_incidents(
    spark: SparkSession, tables_dir: str, window_seconds: float = 10.0, threshold: float = 0.10
) -> DataFrame:
    orders, fills = _inputs(spark, tables_dir)
    return cycle.surveillance_incidents(orders, fills, window_seconds, threshold)


def daily_surveillance_run(spark: SparkSession, tables_dir: str, trade_date="2026-03-11") -> DataFrame:
    orders, fills = _inputs(spark, tables_dir)
    return cycle.daily_surveillance_run(orders, fills, trade_date)


def incident_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that the fill feed's late and corrected messages clear and raise."""
    return revisions.incident_revisions(*_inputs(spark, tables_dir), load_raw_feed(spark, tables_dir))


def compliance_cases(spark: SparkSession, tables_dir: str, window_seconds: float = 10.0, threshold: float = 0.10) -> DataFrame:
    """Assign stored findings and this cycle's incidents to cases in a new store; return one row per case."""
    store = cases.CaseStore(spark, work_dir(spark, "compliance-cases"))
    incidents = surveillance_incidents(spark, tables_dir, window_seconds, threshold)
    store.assign(cases.findings_by_case(load_audit_ledger(spark, tables_dir), incidents))
    return cases.compliance_cases(store.read())


def committed_trade_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the trades that pass every check to a trade store; return all trades with what holds them back."""
    store = trade_store.TradeStore(spark, work_dir(spark, "trade-store"))
    store.commit(trade_store.judged_trades(*_inputs(spark, tables_dir)))
    return store.read()


def _incident_profile(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    def number(incident_type: str):
        return F.sum(F.when(F.col("incident_type") == incident_type, F.col("incidents")).otherwise(0))

    counts = cycle.incident_counts(*_inputs(spark, tables_dir)).groupBy(key).agg(
        number("DROPPED_FILL_BREAK").alias("dropped"),
        number("VOLUME_DRIFT_MISMATCH").alias("drift"),
        number("WASH_TRADE_DETECTED").alias("wash"),
        number("OFF_MARKET_PRICE_SPIKE").alias("off_market"),
    )
    return counts.withColumn("total", F.col("dropped") + F.col("drift") + F.col("wash") + F.col("off_market"))


def symbol_incident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: counts of each incident type from a fresh cycle."""
    return _incident_profile(spark, tables_dir, "symbol")


def account_incident_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: counts of each incident type from a fresh cycle."""
    return _incident_profile(spark, tables_dir, "account_id")


def _seeded_ledger(spark: SparkSession, tables_dir: str, purpose: str) -> ledger.LedgerStore:
    return ledger.LedgerStore.seeded(spark, work_dir(spark, purpose), load_audit_ledger(spark, tables_dir))


def ledger_entries(spark: SparkSession, tables_dir: str, run_id=None, detected_at=None) -> DataFrame:
    """This cycle's incidents numbered after the ledger's highest ID (nothing written)."""
    orders, fills = _inputs(spark, tables_dir)
    run_id, detected_at = _scheduled(orders, run_id, detected_at, 1, DAILY_RUN_TIME)
    incidents = cycle.surveillance_incidents(orders, fills)
    after = ledger.max_violation_id(load_audit_ledger(spark, tables_dir))
    return ledger.ledger_entries(incidents, after, run_id, detected_at)


def append_to_ledger(spark: SparkSession, tables_dir: str, run_id=None, detected_at=None) -> DataFrame:
    """Append one run to a ledger store seeded from audit_ledger; return the whole ledger."""
    orders, fills = _inputs(spark, tables_dir)
    run_id, detected_at = _scheduled(orders, run_id, detected_at, 1, DAILY_RUN_TIME)
    store = _seeded_ledger(spark, tables_dir, "ledger")
    ledger.append_run(store, cycle.surveillance_incidents(orders, fills), run_id, detected_at)
    return store.read()


def surveillance_run(spark: SparkSession, tables_dir: str, run_id=None, detected_at=None) -> DataFrame:
    """The whole batch cycle against a ledger store seeded from audit_ledger."""
    orders, fills = _inputs(spark, tables_dir)
    run_id, detected_at = _scheduled(orders, run_id, detected_at, 1, DAILY_RUN_TIME)
    store = _seeded_ledger(spark, tables_dir, "ledger")
    return runs.surveillance_run(store, orders, fills, run_id, detected_at)


def surveillance_backfill(
    spark: SparkSession, tables_dir: str, first_date=None, last_date=None, detected_at=None
) -> DataFrame:
    """Daily runs ``bf-YYYYMMDD`` for every date of a range (default: all order dates)."""
    orders, fills = _inputs(spark, tables_dir)
    if first_date is None or last_date is None:
        lo, hi = orders.agg(
            F.min(utc_date(F.col("order_timestamp"))), F.max(utc_date(F.col("order_timestamp")))
        ).first()
        first_date, last_date = first_date or lo, last_date or hi
    if detected_at is None:
        detected_at = dt.datetime.combine(date_of(last_date), DAILY_RUN_TIME, tzinfo=dt.timezone.utc)
    store = _seeded_ledger(spark, tables_dir, "ledger")
    return runs.surveillance_backfill(store, orders, fills, first_date, last_date, detected_at)


def ledger_recheck(spark: SparkSession, tables_dir: str, run_id: str = "sv-20260311-01", trade_date=None) -> DataFrame:
    """Compare a stored daily run with a fresh recomputation of its date."""
    orders, fills = _inputs(spark, tables_dir)
    if trade_date is None:
        trade_date = dt.datetime.strptime(run_id.split("-")[1], "%Y%m%d").date()
    return runs.ledger_recheck(load_audit_ledger(spark, tables_dir), orders, fills, run_id, trade_date)


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.audit_report(load_audit_ledger(spark, tables_dir))


def audit_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log lines of every ledger row, also exported as text per run."""
    rows = load_audit_ledger(spark, tables_dir)
    ledger.export_audit_log(rows, work_dir(spark, "audit-log"))
    return ledger_views.audit_log_lines(rows)


def severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.severity_summary(load_audit_ledger(spark, tables_dir))


def distinct_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.distinct_findings(load_audit_ledger(spark, tables_dir))


def new_findings_between_runs(spark: SparkSession, tables_dir: str, prev_run=None, curr_run=None) -> DataFrame:
    """Findings of a run that the previous run did not record (default: the two latest runs)."""
    rows = load_audit_ledger(spark, tables_dir)
    if prev_run is None or curr_run is None:
        latest = ledger_views.latest_runs(rows, 2)
        prev_run, curr_run = prev_run or latest[0], curr_run or latest[-1]
    return ledger_views.new_findings_between_runs(rows, prev_run, curr_run)


def repeat_offender_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.repeat_offender_accounts(load_audit_ledger(spark, tables_dir))


def ledger_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.ledger_counts_by_day(load_audit_ledger(spark, tables_dir))


def ledger_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_views.ledger_run_summary(load_audit_ledger(spark, tables_dir))


def ledger_seal(spark: SparkSession, tables_dir: str, sealing: str = "first") -> DataFrame:
    """Seal every ledger run in a new seal store; return the stored seals."""
    store = seals.SealStore(spark, work_dir(spark, "ledger-seals"))
    store.seal(load_audit_ledger(spark, tables_dir), sealing)
    return store.read()


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite a ledger store seeded from audit_ledger without rows written twice."""
    store = _seeded_ledger(spark, tables_dir, "ledger")
    return runs.compact_ledger(store)


def incident_review_sample(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return ledger_views.incident_review_sample(load_audit_ledger(spark, tables_dir), seed)


# -- fill feed ---------------------------------------------------------------------


def load_fill_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.load_fill_feed(load_raw_feed(spark, tables_dir))


def fill_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.fill_feed_quarantine(load_raw_feed(spark, tables_dir))


def fill_feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = feed_ops.load_fill_feed(load_raw_feed(spark, tables_dir))
    return feed_ops.fill_feed_conflicts(valid, load_fills(spark, tables_dir))


def late_fill_arrivals(spark: SparkSession, tables_dir: str, lateness=dt.timedelta(days=1)) -> DataFrame:
    valid = feed_ops.load_fill_feed(load_raw_feed(spark, tables_dir))
    return feed_ops.late_fill_arrivals(valid, duration_micros(lateness))


def fill_feed_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fillwatch.operators.sequence import sequence_gaps

    return sequence_gaps(load_raw_feed(spark, tables_dir), "msg_seq", "received_at")


def _fill_store(spark: SparkSession, tables_dir: str, root: str) -> runs.FillStore:
    return runs.FillStore.seeded(spark, root, load_fills(spark, tables_dir))


def fill_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw feed into a fills store seeded from fills; return the new trades."""
    root = work_dir(spark, "fill-ingest")
    store = _fill_store(spark, tables_dir, root)
    return runs.land_fill_feed(store, load_raw_feed(spark, tables_dir), f"{root}/quarantine")


def fill_corrections_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert valid feed messages into a fills store; return the merged store."""
    root = work_dir(spark, "fill-merge")
    store = _fill_store(spark, tables_dir, root)
    return runs.merge_fill_corrections(store, load_raw_feed(spark, tables_dir), f"{root}/quarantine")


def feed_to_ledger_run(spark: SparkSession, tables_dir: str, run_id=None, detected_at=None) -> DataFrame:
    """Land the feed, then run every check on the result and append to the ledger."""
    orders = load_parent_orders(spark, tables_dir)
    run_id, detected_at = _scheduled(orders, run_id, detected_at, 2, FEED_RUN_TIME)
    root = work_dir(spark, "feed-run")
    store = ledger.LedgerStore.seeded(spark, f"{root}/ledger", load_audit_ledger(spark, tables_dir))
    fill_store = _fill_store(spark, tables_dir, f"{root}/fills")
    return runs.feed_to_ledger_run(
        store, fill_store, orders, load_raw_feed(spark, tables_dir), f"{root}/quarantine", run_id, detected_at
    )


# -- models ------------------------------------------------------------------------


def fill_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusual price, size and timing of every fill, scored without labels."""
    from fillwatch.operators import models

    return models.fill_anomaly_scores(*_inputs(spark, tables_dir))


def dropped_fill_risk_model(spark: SparkSession, tables_dir: str, split_date=None) -> DataFrame:
    """Train on earlier dates, score later orders for dropped-fill risk (with the hold-out AUC)."""
    from fillwatch.operators import models

    scored, auc = models.dropped_fill_risk_model(*_inputs(spark, tables_dir), load_order_updates(spark, tables_dir), split_date)
    return scored.withColumn("holdout_auc", F.lit(float(auc)))


def account_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Accounts clustered by order, fill, reconciliation and incident profiles."""
    from fillwatch.operators import models

    orders, fills = _inputs(spark, tables_dir)
    profiles = models.account_profiles(
        orders, fills, load_audit_ledger(spark, tables_dir), cycle.incident_counts(orders, fills)
    )
    return models.account_behavior_clusters(profiles, k)
