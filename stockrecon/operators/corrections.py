"""Table corrections as pure transforms that return whole new tables.

Parquet files take no UPDATE, DELETE or MERGE, so each correction maps the
old table and a plan to the new table: deletes are anti joins, updates are
left joins to the plan's unique keys, and counter changes are aggregated per
order before they are applied. Columns not named here, including ones the
schema does not document, pass through unchanged and in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.functions.numbering import number_rows

FINALIZE = "finalize"
REOPEN = "reopen"


def _replace(df: DataFrame, changes: dict[str, Column]) -> DataFrame:
    return df.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in df.columns])


def set_column(df: DataFrame, key: str, column: str, values: DataFrame) -> DataFrame:
    """Give ``column`` its new value, null included, in the rows that ``values`` (``_key``, ``_new``) names."""
    new = F.when(F.col("_key").isNotNull(), F.col("_new").cast(df.schema[column].dataType)).otherwise(F.col(column))
    return df.join(values, F.col(key) == F.col("_key"), "left").withColumn(column, new).select(*df.columns)


def delete_placeholders(items: DataFrame, plan: DataFrame, key: str = "item_id") -> DataFrame:
    """Remove each planned item (plan column ``key``)."""
    ids = plan.select(F.col(key).alias("_del")).where(F.col("_del").isNotNull()).distinct()
    return items.join(ids, items.item_id == ids._del, "left_anti")


def mark_finalized(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Set the flag to 1 and clear the link on planned lines only."""
    hits = plan.select(F.col("line_id").alias("_hit")).distinct()
    j = lines.join(hits, lines.line_id == hits._hit, "left")
    hit = F.col("_hit").isNotNull()
    flag_type = lines.schema["finalized"].dataType
    link_type = lines.schema["placeholder_id"].dataType
    out = _replace(j, {
        "finalized": F.when(hit, F.lit(1).cast(flag_type)).otherwise(F.col("finalized")),
        "placeholder_id": F.when(hit, F.lit(None).cast(link_type)).otherwise(F.col("placeholder_id")),
    })
    return out.drop("_hit")


def shift_counters(orders: DataFrame, plan: DataFrame, delta: int) -> DataFrame:
    """Add ``delta`` to ``finalized_count`` once per planned line of an order.

    Deltas are summed per order first. A null counter stays null: the stored
    value is never recomputed, so earlier drift survives.
    """
    per_order = plan.groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("_n"))
    j = orders.join(per_order, orders.order_id == per_order._oid, "left")
    count_type = orders.schema["finalized_count"].dataType
    shifted = (F.col("finalized_count") + F.coalesce(F.col("_n"), F.lit(0)) * F.lit(delta)).cast(count_type)
    return _replace(j, {"finalized_count": shifted}).drop("_oid", "_n")


def increment_counters(orders: DataFrame, plan: DataFrame) -> DataFrame:
    return shift_counters(orders, plan, 1)


def decrement_counters(orders: DataFrame, plan: DataFrame) -> DataFrame:
    """Subtract one per reopened line, with no floor at zero."""
    return shift_counters(orders, plan, -1)


def first_free_item_id(items: DataFrame, lines: DataFrame) -> int:
    """One above the largest item id or placeholder link (one scalar).

    Counting links too means a dangling link is never revived by a new item.
    """
    mx = items.agg(F.max("item_id").alias("m")).unionByName(
        lines.agg(F.max("placeholder_id").alias("m"))
    )
    return int(mx.agg((F.coalesce(F.max("m"), F.lit(0)) + 1).cast("bigint")).collect()[0][0])


def assign_new_item_ids(plan: DataFrame, first: int) -> DataFrame:
    """Number reopened lines ``first, first+1, ...`` in ``order_id, line_id`` order."""
    return number_rows(plan, ["order_id", "line_id"], first, "new_item_id")


def create_placeholders(items: DataFrame, plan: DataFrame) -> DataFrame:
    """Append one on-order placeholder per planned line for what is outstanding.

    ``plan`` carries ``new_item_id``, ``remaining`` and the line's material
    columns. Columns the schema does not document are null on new rows.
    """
    types = {f.name: f.dataType for f in items.schema.fields}
    new = plan.select(
        F.col("new_item_id").cast(types["item_id"]).alias("item_id"),
        F.col("remaining").cast(types["item_qty"]).alias("item_qty"),
        F.lit(1).cast(types["on_order"]).alias("on_order"),
        F.col("shape_id").cast(types["shape_id"]).alias("shape_id"),
        F.col("grade_id").cast(types["grade_id"]).alias("grade_id"),
        F.col("size_id").cast(types["size_id"]).alias("size_id"),
        F.col("dimension").cast(types["dimension"]).alias("dimension"),
        F.col("job_number").cast(types["job"]).alias("job"),
        F.col("job_number").cast(types["original_job"]).alias("original_job"),
        F.lit(0).cast(types["stock"]).alias("stock"),
        F.lit(0).cast(types["reorder"]).alias("reorder"),
    )
    return items.unionByName(new, allowMissingColumns=True)


def reopen_lines(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Set the flag to 0 (not null) and link each planned line to its new item."""
    hits = plan.select(F.col("line_id").alias("_hit"), F.col("new_item_id").alias("_new"))
    j = lines.join(hits, lines.line_id == hits._hit, "left")
    hit = F.col("_hit").isNotNull()
    flag_type = lines.schema["finalized"].dataType
    link_type = lines.schema["placeholder_id"].dataType
    out = _replace(j, {
        "finalized": F.when(hit, F.lit(0).cast(flag_type)).otherwise(F.col("finalized")),
        "placeholder_id": F.when(hit, F.col("_new").cast(link_type)).otherwise(F.col("placeholder_id")),
    })
    return out.drop("_hit", "_new")


CHANGE_COLUMNS = [
    "line_id", "step", "table_name", "action", "row_key", "new_item_qty",
    "new_finalized", "new_placeholder_id", "counter_delta",
]


def _change(step: int, table: str, action: str, key: Column, **values: Column) -> Column:
    null = {
        "new_item_qty": F.lit(None).cast("decimal(19,4)"),
        "new_finalized": F.lit(None).cast(T.ByteType()),
        "new_placeholder_id": F.lit(None).cast("bigint"),
        "counter_delta": F.lit(None).cast("bigint"),
    }
    null.update(values)
    return F.struct(
        F.lit(step).alias("step"), F.lit(table).alias("table_name"), F.lit(action).alias("action"),
        key.cast("bigint").alias("row_key"),
        null["new_item_qty"].cast("decimal(19,4)").alias("new_item_qty"),
        null["new_finalized"].cast(T.ByteType()).alias("new_finalized"),
        null["new_placeholder_id"].cast("bigint").alias("new_placeholder_id"),
        null["counter_delta"].cast("bigint").alias("counter_delta"),
    )


def plan_changes(plan: DataFrame, kind: str = FINALIZE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Three change rows per planned line, as a live run would apply them.

    Finalize: delete the item, update the line (flag 1, link null), add 1 to
    the order's counter. Reopen: insert the new item for ``remaining``,
    update the line (flag 0, link to the new item), subtract 1. ``keep``
    names plan columns carried onto every row.
    """
    if kind == FINALIZE:
        changes = F.array(
            _change(1, "inventory_items", "delete", F.col("item_id")),
            _change(2, "po_lines", "update", F.col("line_id"),
                    new_finalized=F.lit(1), new_placeholder_id=F.lit(None)),
            _change(3, "purchase_orders", "increment", F.col("order_id"), counter_delta=F.lit(1)),
        )
    elif kind == REOPEN:
        changes = F.array(
            _change(1, "inventory_items", "insert", F.col("new_item_id"), new_item_qty=F.col("remaining")),
            _change(2, "po_lines", "update", F.col("line_id"),
                    new_finalized=F.lit(0), new_placeholder_id=F.col("new_item_id")),
            _change(3, "purchase_orders", "decrement", F.col("order_id"), counter_delta=F.lit(-1)),
        )
    else:
        raise ValueError(f"unknown change kind {kind!r}")
    return plan.select("line_id", *keep, F.inline(changes))
