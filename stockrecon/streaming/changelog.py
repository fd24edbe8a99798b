"""An append-only, replay-safe sink for keyed streaming aggregates.

Each micro-batch of updated rows is written to a folder of its own attempt,
and then a marker for the batch is created with create-if-absent, naming that
folder. Readers follow only the markers. If a batch is replayed after a
failure and its marker exists, the replay is skipped; if the earlier attempt
never got its marker, the replay's folder wins. So nothing is lost or
repeated, a half-written attempt is never read, and nothing is deleted or
renamed. The checkpoint keeps the stream's progress and state; the current
value of a key is its row from the highest batch.

So that reading the current values does not grow with the stream's age,
:meth:`KeyedChangeLog.compact` writes the current rows as a snapshot (also
behind a marker); readers take the newest snapshot plus only the batches
after it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.sinks.fs import FileSystemView

COMPACT_AFTER_BATCHES = 50


class KeyedChangeLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def _fs(self, spark: SparkSession) -> FileSystemView:
        return FileSystemView(spark, self.path)

    def _numbers(self, spark: SparkSession, kind: str) -> list[int]:
        """Batch numbers that have a marker, from the names alone."""
        return sorted(int(n) for n in self._fs(spark).list_names(f"{self.path}/{kind}") if n.isdigit())

    def _target(self, spark: SparkSession, kind: str, batch_id: int) -> str:
        return json.loads(self._fs(spark).read_text(f"{self.path}/{kind}/{batch_id:012d}"))["path"]

    def _commit(self, spark: SparkSession, kind: str, batch_id: int, df: DataFrame) -> None:
        marker = f"{self.path}/{kind}/{batch_id:012d}"
        fs = self._fs(spark)
        if fs.exists(marker):
            return
        target = f"{self.path}/attempts/{kind}-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)
        fs.create_exclusive(marker, json.dumps({"path": target}).encode("utf-8"))

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df.sparkSession, "batches", batch_id, df)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch as they were written."""
        return spark.read.parquet(self._target(spark, "batches", batch_id))

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current row of each key, with the given value schema (keys included)."""
        batches = self._numbers(spark, "batches")
        snaps = self._numbers(spark, "snapshots")
        if not batches and not snaps:
            return spark.createDataFrame([], schema)
        upto = snaps[-1] if snaps else -1
        # Markers up to the newest snapshot are never opened.
        paths = [self._target(spark, "snapshots", upto)] if snaps else []
        paths += [self._target(spark, "batches", b) for b in batches if b > upto]
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        log = spark.read.schema(with_batch).parquet(*paths)
        return self.combined(log, [f.name for f in schema.fields if f.name not in self.keys]).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def combined(self, log: DataFrame, values: list[str]) -> DataFrame:
        """One row per key from its rows in all batches: the latest."""
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def compact(self, spark: SparkSession, schema: T.StructType) -> int | None:
        """Write the current rows as a snapshot up to the last batch; return its batch id."""
        batches = self._numbers(spark, "batches")
        if not batches:
            return None
        upto = max(batches)
        self._commit(spark, "snapshots", upto, self.current(spark, schema))
        return upto

    def maybe_compact(self, spark: SparkSession, schema: T.StructType,
                      after: int = COMPACT_AFTER_BATCHES) -> int | None:
        """Compact once ``after`` batches have piled up since the last snapshot."""
        batches = self._numbers(spark, "batches")
        snaps = self._numbers(spark, "snapshots")
        upto = max(snaps) if snaps else -1
        if sum(1 for b in batches if b > upto) >= after:
            return self.compact(spark, schema)
        return None


def run_until_caught_up(
    stream: DataFrame, sink: KeyedChangeLog, checkpoint: str, output_mode: str = "update"
) -> None:
    """Process everything available now, then stop; a later call resumes."""
    q = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
