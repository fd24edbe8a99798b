"""Inspection helpers: table census, key-ordered samples, parameterised SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_census(tables: dict[str, DataFrame], pattern: str = "%") -> DataFrame:
    """Row count of each table whose name matches a LIKE ``pattern``, ignoring case.

    The name test is a filter over literal names, so Catalyst folds it and
    never scans a table whose name does not match.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.where(F.lower(F.col("table_name")).like(pattern.lower()))


def sample_rows(df: DataFrame, where: str | None = None, n: int = 10, key: str | None = None) -> DataFrame:
    """The ``n`` rows with the smallest key among rows where ``where`` is true.

    ``key`` defaults to the first column; rows where the condition is null
    are left out; every column is returned unchanged. Planned as a top-k.
    """
    key = key or df.columns[0]
    rows = df if where is None else df.where(F.coalesce(F.expr(where), F.lit(False)))
    return rows.orderBy(F.col(key).asc_nulls_last()).limit(n)


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised SQL statement over ``tables`` registered as views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
