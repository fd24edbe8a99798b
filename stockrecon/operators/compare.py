"""Differences between two versions of the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.model import KEYS, LEDGER_TABLES, Ledger


def table_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Rows (row_key, change, changed_columns) for each key whose rows differ.

    All columns count. A column that only one version has is null in the other.
    """
    columns = older.columns + [c for c in newer.columns if c not in older.columns]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = [F.col(f"`{c}`") if c in df.columns else F.lit(None) for c in columns]
        return df.select(F.col(key).alias(f"{name}_key"), F.struct(*[v.alias(c) for v, c in zip(values, columns)]).alias(name))

    both = side(older, "older").join(side(newer, "newer"), F.col("older_key") == F.col("newer_key"), "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col("older")[c].eqNullSafe(F.col("newer")[c]), F.lit(c)) for c in columns]))
    change = F.when(F.col("newer_key").isNull(), "deleted").when(F.col("older_key").isNull(), "inserted").otherwise("updated")
    return both.select(
        F.coalesce("older_key", "newer_key").cast("bigint").alias("row_key"), change.alias("change"), differing.alias("differing"),
    ).where((F.col("change") != "updated") | (F.size("differing") > 0)).select(
        "row_key", "change", F.when(F.col("change") == "updated", F.col("differing")).alias("changed_columns"))


def ledger_changes(older: Ledger, newer: Ledger) -> DataFrame:
    """:func:`table_changes` of the three ledger tables, with their names."""
    return reduce(DataFrame.unionByName, [
        table_changes(older.table(t), newer.table(t), KEYS[t]).select(F.lit(t).alias("table_name"), "*")
        for t in LEDGER_TABLES])
