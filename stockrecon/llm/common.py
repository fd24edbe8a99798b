"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast only when it has been counted and holds at most this many rows.
BROADCAST_ROWS = 200_000

#: ASCII white space: what separates words.
SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``.

    Only a local session that has none gets a temporary folder; a cluster session
    without the setting fails.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them from there from now on."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """Hint a broadcast if the counted rows stay under the bound; beyond it Spark shuffles."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def below_share(key: Column, share: Column) -> Column:
    """Whether a 64-bit hash lies in the lowest `share` (0 to 1) of all hashes."""
    return key / 2.0**64 + 0.5 <= share


def first_by_hash(rows: DataFrame, key: str, number: int) -> DataFrame:
    """The `number` rows with the lowest hashes in the column `key`.

    A bound on the hash leaves about twice as many rows to sort, so what the tasks send
    does not grow with their number.
    """
    share = (2.0 * number + 100) / max(rows.count(), 1)
    return rows.filter(below_share(F.col(key), F.lit(share))).orderBy(*rows.columns).limit(number)


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    """How many words a text has, without keeping them."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def null_safe_hash(*columns: Column) -> Column:
    """One 64-bit key for a combination of values in which nulls count as values."""
    parts: list[Column] = []
    for column in columns:
        parts += [column.isNull(), F.coalesce(column.cast("string"), F.lit(""))]
    return F.xxhash64(*parts)


def packed(df: DataFrame) -> Column:
    """The whole input row as one struct, so that working columns never clash with its names."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns])
