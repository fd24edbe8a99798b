"""Typed reads of the ledger tables from files.

Each table lives at ``<root>/<table>.<fmt>`` (a file or a folder of files).
Documented columns are cast to their fixed type and a missing one fails the
read; other columns pass through untouched. Text is never trimmed or
case-folded and null flags or quantities stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.model import ALL_TABLES, LEDGER_TABLES, SCHEMAS, Ledger


class MissingColumnError(ValueError):
    """A documented column is absent from a source table."""


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def _lossless_type(target: T.DataType, source: T.DataType) -> T.DataType:
    """Widen a decimal target so that a finer source keeps all its digits."""
    if isinstance(target, T.DecimalType) and isinstance(source, T.DecimalType):
        scale = max(target.scale, source.scale)
        whole = max(target.precision - target.scale, source.precision - source.scale)
        return T.DecimalType(min(38, whole + scale), scale)
    return target


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast documented columns of ``table`` to their types; keep extra columns."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in SCHEMAS[table] if name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks documented column(s): {', '.join(missing)}")
    documented = {name: dtype for name, dtype in SCHEMAS[table]}
    cols: list[Column] = []
    for name in df.columns:
        if name in documented:
            target = _lossless_type(documented[name], present[name])
            col = F.col(name) if present[name] == target else F.col(name).cast(target)
            cols.append(col.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One table read from files and conformed to its fixed schema."""
    return conform(spark.read.format(fmt).load(table_path(root, table, fmt)), table)


def read_ledger(spark: SparkSession, root: str, fmt: str = "parquet") -> Ledger:
    """The three ledger tables, typed, exactly as stored (no rows set aside)."""
    t = {name: read_table(spark, root, name, fmt) for name in LEDGER_TABLES}
    return Ledger(*(t[n] for n in LEDGER_TABLES))


def read_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All five tables of a data folder, typed."""
    return {name: read_table(spark, root, name, fmt) for name in ALL_TABLES}


def split_bad_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a table into rows with a usable key and rows to set aside.

    A key is usable when it is not null and occurs once. Every row that
    shares a repeated key is set aside, not just the later copies, because
    nothing says which copy is right. Returns ``(clean, quarantined, counts)``
    where ``counts`` has one row: rows_read, null_keys, repeated_key_rows.
    The per-key count is a map-side-combined aggregate, so one hot key does
    not land whole in a single task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.where(F.col(key).isNotNull() & (F.col("_n") > 1)).select(key)
    clean = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti")
    quarantined = df.where(F.col(key).isNull()).unionByName(df.join(repeated, key, "left_semi"))
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("repeated_key_rows"),
    )
    return clean, quarantined, counts


def load_report_row(table: str, counts: DataFrame) -> DataFrame:
    """``counts`` of :func:`split_bad_keys` as one report row for ``table``."""
    return counts.select(
        F.lit(table).alias("table_name"),
        "rows_read",
        "null_keys",
        "repeated_key_rows",
        (F.col("rows_read") - F.col("null_keys") - F.col("repeated_key_rows")).alias("rows_loaded"),
    )
