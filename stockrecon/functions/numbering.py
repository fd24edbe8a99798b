"""Dense, reproducible numbering in a given order, without a global window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned on the sort key, numbered within their partition,
and shifted by the row count of all earlier partitions. Range boundaries come from
a sample, so two shuffles of the same rows may cut them differently: the numbered
rows are written to the checkpoint folder once, and both the counts and the result
are read from there. The per-partition count table has one row per partition, so
it is small by construction and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame, order_by: list[str], first: int, out_col: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out_col = first + rank - 1``, ranking rows by ``order_by`` from 1.

    The sort key must be unique for the numbering to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_by))
    ).checkpoint()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_pid", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    with_off = local.join(F.broadcast(offsets), "_pid", "inner")
    return with_off.withColumn(
        out_col, (F.lit(int(first)) + F.col("_off") + F.col("_local") - 1).cast("bigint")
    ).drop("_pid", "_local", "_off")
