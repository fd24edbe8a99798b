"""Streaming jobs: clean ingest, item balances, receipt progress, daily volume.

Each job keeps its progress and state in ``<work>/checkpoint`` and its output
in ``<work>/out``; running it again with the same folder resumes where it
stopped, so a restart neither loses nor repeats records. Duplicates are
removed with streaming state keyed by ``transaction_id``; that state
remembers every id seen, because a record may be delivered again at any
later time and none may be dropped for lateness. The state store should be
RocksDB-backed on large streams.

Copies of a movement may differ, as when a re-delivery fills a missing value.
Each column then takes its earliest recorded value that is not null, in whatever
order copies arrive. ``ingest_transactions`` and ``item_balances`` keep that merge
as state per id; balances book only what a batch changes about a movement.

The receipt and volume jobs count one value of a movement each. They dedupe
twice, in one query: the first copy of each id supplies the count, and the first
copy of each id *with a quantity* supplies the quantity. Copies with a null
grouping key are dropped before deduplication, so a later copy that carries the
key is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.functions.movements import HOUR_MICROS, delay_micros, normalized_type, signed_quantity, utc_date
from stockrecon.sources.movements import unique_movements
from stockrecon.streaming.changelog import KeyedChangeLog, run_until_caught_up

INGEST_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("quantity", T.DecimalType(18, 4)),
    T.StructField("txn_ts", T.TimestampType()),
    T.StructField("first_recorded_ts", T.TimestampType()),
    T.StructField("copies", T.LongType()),
    T.StructField("user_code", T.StringType()),
    T.StructField("memo", T.StringType()),
])

BALANCE_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("net_change", T.DecimalType(28, 4)),
    T.StructField("movements", T.LongType()),
    T.StructField("last_txn_ts", T.TimestampType()),
    T.StructField("taken_back", T.BooleanType()),
])

BOOKED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampType()),
])

RECEIPT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("streamed_received", T.DecimalType(28, 4)),
    T.StructField("receipts", T.LongType()),
])

VOLUME_SCHEMA = T.StructType([
    T.StructField("txn_date", T.DateType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("movements", T.LongType()),
    T.StructField("quantity_total", T.DecimalType(28, 4)),
])


def _normalized(stream: DataFrame) -> DataFrame:
    return stream.withColumn("txn_type", normalized_type())


def counted_once(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ``keys, _one, quantity``: each id once with 1 and no quantity, and
    once more (if any copy has one) with 0 and its quantity."""
    first = stream.dropDuplicates(["transaction_id"]).select(
        *keys, F.lit(1).alias("_one"), F.lit(None).cast("decimal(18,4)").alias("quantity")
    )
    valued = (
        stream.where(F.col("quantity").isNotNull())
        .dropDuplicates(["transaction_id"])
        .select(*keys, F.lit(0).alias("_one"), "quantity")
    )
    return first.unionByName(valued)


def ingest_transactions(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Clean movement table: one row per id, normalized type, copies and lateness."""
    agg = unique_movements(stream)
    sink = KeyedChangeLog(f"{work}/out", ["transaction_id"])
    run_until_caught_up(agg, sink, f"{work}/checkpoint")
    sink.maybe_compact(spark, INGEST_SCHEMA)
    return read_ingested(spark, work)


def read_ingested(spark: SparkSession, work: str) -> DataFrame:
    cur = KeyedChangeLog(f"{work}/out", ["transaction_id"]).current(spark, INGEST_SCHEMA)
    late = delay_micros("first_recorded_ts", "txn_ts") > HOUR_MICROS
    return cur.select(
        "transaction_id", "item_id", "line_id", "txn_type", "quantity", "txn_ts",
        "first_recorded_ts", "copies", F.coalesce(late, F.lit(False)).alias("late"), "user_code", "memo",
    )


class BalanceLog(KeyedChangeLog):
    """What each batch changes about the balance of an item.

    ``last_txn_ts`` is the latest movement that a batch books. Taking a movement back may
    remove the latest of its item, so ``taken_back`` marks items whose latest movement has
    to be looked up among the movements themselves, which are kept beside the changes.
    """

    def __init__(self, path: str):
        super().__init__(path, ["item_id"])
        self.booked = KeyedChangeLog(f"{self.path}/booked", ["transaction_id"])

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        merged = df.select("transaction_id", *_before_and_after())
        self.booked.write_batch(merged.select("*", "after.item_id", "after.txn_ts"), batch_id)
        changed = self.booked.read_batch(df.sparkSession, batch_id).where("NOT before <=> after").drop("item_id", "txn_ts")
        entry = "named_struct('item_id', {0}.item_id, 'change', {1}{0}.amount, 'one', {1}1, 'txn_ts', {0}.txn_ts, 'moved', moved)"
        moved = ~(F.col("before.item_id").eqNullSafe(F.col("after.item_id")) & F.col("before.txn_ts").eqNullSafe(F.col("after.txn_ts")))
        booked = changed.withColumn("moved", moved).selectExpr(
            f"inline(array({entry.format('after', '')}, {entry.format('before', '-')}))").where("item_id IS NOT NULL")
        super().write_batch(booked.groupBy("item_id").agg(
            F.sum("change").cast("decimal(28,4)").alias("net_change"), F.sum("one").cast("bigint").alias("movements"),
            F.max(F.when(F.col("one") > 0, F.col("txn_ts"))).alias("last_txn_ts"),
            F.max((F.col("one") < 0) & F.col("moved")).alias("taken_back"),
        ), batch_id)

    def combined(self, log: DataFrame, values: list[str]) -> DataFrame:
        return log.groupBy("item_id").agg(
            F.sum("net_change").alias("net_change"), F.sum("movements").alias("movements"),
            F.max("last_txn_ts").alias("last_txn_ts"), F.max("taken_back").alias("taken_back"))

    def balances(self, spark: SparkSession) -> DataFrame:
        totals = self.current(spark, BALANCE_SCHEMA).where("movements > 0")
        taken_back = totals.where("taken_back").select("item_id")
        latest = self.booked.current(spark, BOOKED_SCHEMA).join(taken_back, "item_id", "left_semi").groupBy("item_id").agg(
            F.max("txn_ts").alias("latest"))
        return totals.join(latest, "item_id", "left").select(
            "item_id", "net_change", "movements",
            F.when(F.col("taken_back"), F.col("latest")).otherwise(F.col("last_txn_ts")).alias("last_txn_ts"))


def _before_and_after() -> list[Column]:
    """A movement merged from the copies known before the latest batch, and from all of them."""
    def merged(copies: Column, name: str) -> Column:
        def first(field: str) -> Column:
            known = F.filter(copies, lambda copy: copy[field].isNotNull())
            return F.array_min(F.transform(known, lambda copy: F.struct(copy["recorded_ts"], copy[field].alias("value"))))["value"]

        return F.struct(first("item_id").alias("item_id"), first("txn_ts").alias("txn_ts"),
                        signed_quantity(first("txn_type"), first("quantity")).alias("amount")).alias(name)

    batch = F.array_max(F.col("copies.read_at"))
    return [merged(F.filter("copies", lambda copy: copy["read_at"] < batch), "before"), merged(F.col("copies"), "after")]


def item_balances(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Running net quantity change per item, each transaction id counted once.

    The state of an id holds its copies with the time of the batch that read them, so a
    batch can take back what earlier copies booked and book the merged movement instead.
    """
    copies = _normalized(stream).withColumn("read_at", F.current_timestamp()).select(
        "transaction_id", F.struct("recorded_ts", "item_id", "txn_type", "quantity", "txn_ts", "read_at").alias("copy"))
    agg = copies.groupBy("transaction_id").agg(F.collect_list("copy").alias("copies"))
    sink = BalanceLog(f"{work}/out")
    run_until_caught_up(agg, sink, f"{work}/checkpoint")
    sink.maybe_compact(spark, BALANCE_SCHEMA)
    return sink.balances(spark)


def receipt_progress(spark: SparkSession, stream: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """Receipts streamed per order line so far, and whether the line is complete.

    The stream adds up receipts by line alone. ``lines`` joins when the result is read,
    so a corrected ordered quantity counts at once, and a receipt that came before its
    line shows up as soon as the line exists.
    """
    receipts = _normalized(stream).where((F.col("txn_type") == "RECEIVE") & F.col("line_id").isNotNull())
    once = counted_once(receipts, ["line_id"])
    agg = once.groupBy("line_id").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("streamed_received"),
        F.sum("_one").cast("bigint").alias("receipts"),
    )
    sink = KeyedChangeLog(f"{work}/out", ["line_id"])
    run_until_caught_up(agg, sink, f"{work}/checkpoint")
    sink.maybe_compact(spark, RECEIPT_SCHEMA)
    cur = sink.current(spark, RECEIPT_SCHEMA).join(
        lines.select("line_id", "order_id", "ordered_qty"), "line_id"
    ).select("line_id", "order_id", "ordered_qty", "streamed_received", "receipts")
    complete = F.col("ordered_qty").isNotNull() & (F.col("streamed_received") >= F.col("ordered_qty"))
    return cur.withColumn(
        "status", F.when(F.coalesce(complete, F.lit(False)), F.lit("complete")).otherwise(F.lit("partial"))
    )


def daily_movement_volume(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Movements and quantity per UTC day of ``txn_ts`` and type; late records count in their day."""
    once = counted_once(_normalized(stream), ["txn_type", "txn_ts"])
    agg = once.groupBy(utc_date("txn_ts").alias("txn_date"), "txn_type").agg(
        F.sum("_one").cast("bigint").alias("movements"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity_total"),
    )
    sink = KeyedChangeLog(f"{work}/out", ["txn_date", "txn_type"])
    run_until_caught_up(agg, sink, f"{work}/checkpoint")
    sink.maybe_compact(spark, VOLUME_SCHEMA)
    return sink.current(spark, VOLUME_SCHEMA)
