"""Read-only jobs over the three ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockrecon.model import ALL_TABLES, ITEMS, KEYS, LINES, MOVEMENTS, ORDERS
from stockrecon.operators import checks, reports, selections
from stockrecon.operators.inspect import sample_rows as _sample_rows
from stockrecon.operators.inspect import sql_query as _sql_query
from stockrecon.operators.inspect import table_census as _table_census
from stockrecon.plans.finalize import apply_finalize, decide, plan_of
from stockrecon.sources.files import read_ledger, read_table, read_tables


def finalize_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.finalize_candidates(read_ledger(spark, root))


def any_receipt_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.any_receipt_candidates(read_ledger(spark, root))


def full_receipt_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.full_receipt_candidates(read_ledger(spark, root))


def pending_partial_receipts(spark: SparkSession, root: str) -> DataFrame:
    return selections.pending_partial_receipts(read_ledger(spark, root))


def reopen_candidates(spark: SparkSession, root: str) -> DataFrame:
    return selections.reopen_candidates(read_ledger(spark, root))


def received_open_lines(spark: SparkSession, root: str) -> DataFrame:
    return selections.received_open_lines(read_ledger(spark, root))


def finalized_received_lines(spark: SparkSession, root: str) -> DataFrame:
    return selections.finalized_received_lines(read_ledger(spark, root))


def clean_finalized_lines(spark: SparkSession, root: str) -> DataFrame:
    return selections.clean_finalized_lines(read_ledger(spark, root))


def open_line_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return selections.open_line_placeholders(read_ledger(spark, root))


def received_line_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return selections.received_line_placeholders(read_ledger(spark, root))


def guard_decisions(spark: SparkSession, root: str) -> DataFrame:
    return checks.guard_decisions(read_ledger(spark, root)).drop("order_number")


def orphan_zero_inventory(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_zero_inventory(read_ledger(spark, root))


def half_finalized_lines(spark: SparkSession, root: str) -> DataFrame:
    return checks.half_finalized_lines(read_ledger(spark, root))


def line_status(
    spark: SparkSession, root: str, order_id: int | None = None, line_id: int | None = None
) -> DataFrame:
    return checks.line_status(read_ledger(spark, root), order_id, line_id)


def inventory_exists(spark: SparkSession, root: str, item_ids: DataFrame | None = None) -> DataFrame:
    """Existence and references of the given item ids; by default of all that movements or lines name."""
    movements, ledger = read_table(spark, root, MOVEMENTS), read_ledger(spark, root)
    if item_ids is None:
        item_ids = movements.select("item_id").union(ledger.lines.select("placeholder_id"))
    return checks.inventory_exists(ledger, movements, item_ids)


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    ledger = read_ledger(spark, root)
    moves = read_table(spark, root, MOVEMENTS)
    return checks.reference_audit([
        (ledger.lines, LINES, "placeholder_id", ledger.items, ITEMS, "item_id"),
        (ledger.lines, LINES, "order_id", ledger.orders, ORDERS, "order_id"),
        (moves, MOVEMENTS, "item_id", ledger.items, ITEMS, "item_id"),
        (moves, MOVEMENTS, "line_id", ledger.lines, LINES, "line_id"),
    ])


def shared_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return checks.shared_placeholders(read_ledger(spark, root))


def order_number_collisions(spark: SparkSession, root: str) -> DataFrame:
    return checks.order_number_collisions(read_ledger(spark, root))


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root)
    return checks.key_audit({name: (tables[name], KEYS[name]) for name in ALL_TABLES})


def candidates_by_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.candidates_by_order(read_ledger(spark, root))


def selection_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.selection_funnel(read_ledger(spark, root))


def zero_inventory_by_on_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_inventory_by_on_order(read_ledger(spark, root))


def inventory_by_on_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_by_on_order(read_ledger(spark, root))


def receive_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.receive_status_breakdown(read_ledger(spark, root))


def linked_zero_by_finalized(spark: SparkSession, root: str) -> DataFrame:
    return reports.linked_zero_by_finalized(read_ledger(spark, root))


def finalized_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.finalized_profile(read_ledger(spark, root))


def link_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_null_profile(read_ledger(spark, root))


def received_open_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.received_open_totals(read_ledger(spark, root))


def deletion_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.deletion_impact(read_ledger(spark, root))


def counter_reconciliation(
    spark: SparkSession, root: str, mode: str = "all", order_id: int | None = None
) -> DataFrame:
    return reports.counter_reconciliation(read_ledger(spark, root), mode, order_id)


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_summary(read_ledger(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.run_summary(read_ledger(spark, root))


def skip_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.skip_reason_counts(read_ledger(spark, root))


def outstanding_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.outstanding_totals(read_ledger(spark, root))


def before_after_report(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts now and after a current-rule finalize, without writing."""
    before = read_ledger(spark, root)
    after = apply_finalize(before, plan_of(decide(before)))
    return reports.before_after_report(before, after)


def top_orders_by_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_orders_by_candidates(read_ledger(spark, root))


def top_orders_received_open(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_orders_received_open(read_ledger(spark, root))


def receipt_variance_topk(spark: SparkSession, root: str) -> DataFrame:
    return reports.receipt_variance_topk(read_ledger(spark, root))


def finalized_receipt_variance(spark: SparkSession, root: str) -> DataFrame:
    return reports.finalized_receipt_variance(read_ledger(spark, root))


def ledger_health_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_health_report(read_ledger(spark, root))


def approx_distinct_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_orders_by_state(read_ledger(spark, root))


def approx_outstanding_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_outstanding_quantiles(read_ledger(spark, root))


def candidate_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return checks.candidate_risk_flags(read_ledger(spark, root))


def table_census(spark: SparkSession, root: str, pattern: str = "%") -> DataFrame:
    return _table_census(read_tables(spark, root), pattern)


def sample_rows(
    spark: SparkSession, root: str, table: str = LINES, where: str | None = None, n: int = 10
) -> DataFrame:
    return _sample_rows(read_table(spark, root, table), where, n)


#: Open lines per order number, on orders with at least :min_count finalized lines.
OPEN_LINES_SQL = (
    "SELECT o.order_number, count(*) AS open_lines FROM po_lines l "
    "JOIN purchase_orders o ON o.order_id = l.order_id "
    "WHERE (l.finalized = 0 OR l.finalized IS NULL) AND o.finalized_count >= :min_count "
    "GROUP BY o.order_number"
)


def sql_query(spark: SparkSession, root: str, sql: str = OPEN_LINES_SQL, args: dict | None = None) -> DataFrame:
    """A statement over the ledger tables, with named parameters taken from ``args``."""
    if sql == OPEN_LINES_SQL:
        args = {"min_count": 1} | (args or {})
    return _sql_query(spark, read_ledger(spark, root).tables(), sql, args)


def placeholder_quantity_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.placeholder_quantity_drift(read_ledger(spark, root))


def order_finalization_progress(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_finalization_progress(read_ledger(spark, root))


def material_on_order_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.material_on_order_report(read_ledger(spark, root))


def open_receipt_aging(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_receipt_aging(read_ledger(spark, root))
