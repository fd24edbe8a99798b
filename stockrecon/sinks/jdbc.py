"""Write a run's planned changes to a staging table of the owning database.

The database then applies the staged rows in one transaction of its own.
Rows of a repeated ``run_id`` replace the earlier ones: they are deleted
with one statement on the driver's connection before the batched append.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_COLUMNS = [
    "run_id", "line_id", "step", "table_name", "action", "row_key", "new_finalized",
    "new_placeholder_id", "counter_delta",
]

_SAFE = re.compile(r"^[A-Za-z0-9_.\-]+$")


def staging_rows(changes: DataFrame, run_id: str) -> DataFrame:
    """Change rows of :func:`plan_changes` in the staging table's columns."""
    return changes.select(
        F.lit(run_id).alias("run_id"), "line_id", F.col("step").cast("int").alias("step"),
        "table_name", "action", "row_key", "new_finalized", "new_placeholder_id", "counter_delta",
    )


def _delete_run(spark: SparkSession, url: str, table: str, run_id: str, props: dict) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        meta = conn.getMetaData()
        found = meta.getTables(None, None, table, None).next() or meta.getTables(None, None, table.upper(), None).next()
        if found:
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE run_id = ?")
            stmt.setString(1, run_id)
            stmt.executeUpdate()
            stmt.close()
            if not conn.getAutoCommit():
                conn.commit()
    finally:
        conn.close()


def export_changes_jdbc(
    spark: SparkSession, changes: DataFrame, url: str, table: str, run_id: str, props: dict,
    batchsize: int = 10_000,
) -> DataFrame:
    """Stage ``changes`` for ``run_id`` and return the staged rows read back."""
    if not _SAFE.match(table) or not _SAFE.match(run_id):
        raise ValueError("table and run_id must be plain identifiers")
    _delete_run(spark, url, table, run_id, props)
    staging_rows(changes, run_id).write.jdbc(
        url, table, mode="append", properties={**props, "batchsize": str(batchsize)}
    )
    query = f"(SELECT * FROM {table} WHERE run_id = '{run_id}') staged"
    return spark.read.jdbc(url, query, properties=props)
