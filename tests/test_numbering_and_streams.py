"""Distributed numbering, and streams that stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stockrecon.functions.numbering import number_rows
from stockrecon.model import MOVEMENTS
from stockrecon.session import new_work_dir
from stockrecon.sources.files import read_table
from tests.conftest import data_dir


def test_numbering_is_dense_and_ordered_under_skew(spark):
    # one hot order holds a third of the rows
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("order_id"),
        F.col("id").alias("line_id"),
    )
    out = number_rows(df, ["order_id", "line_id"], 1000, "n", partitions=16).collect()
    ranked = sorted(out, key=lambda r: (r["order_id"], r["line_id"]))
    assert [r["n"] for r in ranked] == list(range(1000, 4000))


def _split_movements(spark, parts: int) -> tuple[str, list[str]]:
    """Write the movement table as ``parts`` files ordered by arrival, in a new folder."""
    src = read_table(spark, data_dir("sf0.001"), MOVEMENTS)
    rows = src.orderBy("recorded_ts", "transaction_id").collect()
    staging = new_work_dir(spark, "split")
    files = []
    chunk = len(rows) // parts + 1
    for i in range(parts):
        piece = spark.createDataFrame(rows[i * chunk:(i + 1) * chunk], src.schema)
        path = f"{staging}/part{i}"
        piece.coalesce(1).write.parquet(path)
        files.append(path)
    return staging, files


def _feed(spark, files, target):
    """Move one written file into the watched folder (as a delivery would)."""
    os.makedirs(target, exist_ok=True)
    for path in files:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(target, f"{os.path.basename(path)}-{name}"))


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_change_log_compaction_keeps_current_rows(spark):
    from pyspark.sql import types as T

    from stockrecon.streaming.changelog import KeyedChangeLog

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    log = KeyedChangeLog(new_work_dir(spark, "changelog"), ["k"])
    log.write_batch(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    log.write_batch(spark.createDataFrame([(1, 11)], schema), 1)
    before = sorted(tuple(r) for r in log.current(spark, schema).collect())
    assert before == [(1, 11), (2, 20)]
    assert log.compact(spark, schema) == 1
    log.write_batch(spark.createDataFrame([(2, 21), (3, 30)], schema), 2)
    log.write_batch(spark.createDataFrame([(2, 99), (3, 99)], schema), 2)  # a replay of a committed batch
    after = sorted(tuple(r) for r in log.current(spark, schema).collect())
    assert after == [(1, 11), (2, 21), (3, 30)]
    assert log.compact(spark, schema) == 2
    assert sorted(tuple(r) for r in log.current(spark, schema).collect()) == after


def test_numbering_stays_dense_when_boundaries_are_sampled(spark):
    folder = f"{new_work_dir(spark, 'numbering')}/rows"
    spark.range(200_000).select(
        F.xxhash64("id").alias("order_id"), F.col("id").alias("line_id"), F.md5(F.col("id").cast("string")).alias("note"),
        F.rand(3).alias("remaining"),
    ).repartition(8).write.parquet(folder)
    out = number_rows(spark.read.parquet(folder), ["order_id", "line_id"], 1, "n", partitions=16)
    got = out.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (200_000, 1, 200_000)


def _receipt(spark, number: int, line: int, quantity: int):
    return spark.sql(f"""
        SELECT {number}L transaction_id, 1L item_id, {line}L line_id, 'Receive\t' txn_type,
               CAST({quantity} AS DECIMAL(18,4)) quantity, TIMESTAMP'2025-01-01' txn_ts,
               TIMESTAMP'2025-01-01' recorded_ts, 'u' user_code, '' memo""")
