"""What happened to each order line over time, from orders, receipts and run logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.functions.movements import HOUR_MICROS
from stockrecon.session import dealt
from stockrecon.sources.movements import unique_movements
from stockrecon.sources.runlog import starts

TOTAL = "decimal(28,4)"

# First words of the log messages that tell what a run did to a line, and the event each stands for.
RUN_EVENTS = {"FINALIZED": "finalized", "REOPENED": "reopened", "SKIPPED": "skipped"}


def receipts(movements: DataFrame) -> DataFrame:
    """(line_id, event_at, transaction_id, quantity) of each receipt, however often it was delivered."""
    return (
        unique_movements(movements, ("line_id", "txn_type", "quantity", "txn_ts"))
        .where("txn_type = 'RECEIVE' AND line_id IS NOT NULL")
        .select("line_id", F.col("txn_ts").alias("event_at"), "transaction_id", "quantity")
    )


def committed_line_events(run_log: DataFrame, words: tuple[str, ...] = tuple(RUN_EVENTS)) -> DataFrame:
    """(line_id, event_at, event, run_name), once per committed run, line and event.

    All events of a run get the run's earliest logged time, since single lines may lack
    theirs; a run without any time is left out. Logs may be loaded twice.
    """
    runs = (
        run_log.groupBy("run_name").agg(F.min("logged_at").alias("event_at"), F.max(starts("COMMIT")).alias("committed"))
        .where("committed AND event_at IS NOT NULL").select("run_name", "event_at")
    )
    event = F.coalesce(*[F.when(starts(f"{word} "), RUN_EVENTS[word]) for word in words])
    lines = F.regexp_extract_all("message", F.lit(" line=(0|[1-9][0-9]*)(?= )"))
    return (
        run_log.select("run_name", event.alias("event"), F.explode(lines).alias("line")).where("event IS NOT NULL")
        .select("run_name", "event", F.col("line").try_cast("bigint").alias("line_id")).where("line_id IS NOT NULL")
        .distinct().join(runs, "run_name").select("line_id", "event_at", "event", "run_name")
    )


def with_other_events(received: DataFrame, *others: DataFrame) -> DataFrame:
    """Receipts and other events of lines as one table; columns that one lacks are null.

    The others are dealt anew before they are stacked. Adaptive execution gives each part
    of a union tasks by its bytes, so their joins would else run in one or two tasks.
    """
    anew = [other.repartition("line_id", "event_at") for other in others]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), anew, received)


def with_running_totals(events: DataFrame, lines: DataFrame, order: list[str]) -> DataFrame:
    """Events of ``lines`` in time order, with their place, the quantity so far and the line's whole quantity.

    ``events`` has line_id, event_at, quantity and the columns of ``order``, which settle
    equal times. Adds the columns of ``lines``, seq (from 1), so_far and whole. Places and
    sums are worked out within each hour of a line. Only the last row of an hour meets the
    line's other hours, so a line with very many events is spread over tasks. Events
    without a time come first.
    """
    hour = F.coalesce(F.floor(F.unix_micros("event_at") / HOUR_MICROS), F.lit(-1 << 62))
    within = Window.partitionBy("line_id", "hour").orderBy("event_at", *order)
    so_far = F.coalesce(F.sum("quantity").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    placed = dealt(events.withColumn("hour", hour), "line_id", "hour").withColumns(
        {"place": F.row_number().over(within), "within": so_far, "last": F.lead("line_id").over(within).isNull()})
    line = Window.partitionBy("line_id")
    earlier = line.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        dealt(placed.where("last").select("line_id", "hour", "place", "within"), "line_id").join(lines, "line_id")
        .select(
            *lines.columns, "hour", F.coalesce(F.sum("place").over(earlier), F.lit(0)).alias("events_before"),
            F.coalesce(F.sum("within").over(earlier), F.lit(0)).alias("quantity_before"),
            F.coalesce(F.sum("within").over(line), F.lit(0)).cast(TOTAL).alias("whole"))
    )
    return (
        placed.join(hours, ["line_id", "hour"])
        .withColumn("seq", F.col("events_before") + F.col("place"))
        .withColumn("so_far", (F.col("quantity_before") + F.col("within")).cast(TOTAL))
        .drop("hour", "place", "within", "last", "events_before", "quantity_before")
    )


def line_history(
    orders: DataFrame, lines: DataFrame, movements: DataFrame, run_log: DataFrame, line_id: int | None = None
) -> DataFrame:
    """Every event of every order line, or of one: entered, received, finalized, reopened, skipped.

    Equal times are settled by event, transaction and run. Lines whose order is missing
    or has no time of entry start with their first other event.
    """
    def of_line(df: DataFrame) -> DataFrame:
        return df if line_id is None else df.where(F.col("line_id") == line_id)

    known = of_line(lines.select("line_id", "order_id"))
    entered = known.join(orders.select("order_id", F.col("created_at").alias("event_at")), "order_id").where(
        "event_at IS NOT NULL").select("line_id", "event_at", F.lit("entered").alias("event"))
    received = of_line(receipts(movements)).withColumn("event", F.lit("received"))
    events = with_other_events(received, entered, of_line(committed_line_events(run_log)))
    return with_running_totals(events, known.select("line_id"), ["event", "transaction_id", "run_name"]).select(
        "line_id", F.col("seq").cast("bigint").alias("seq"), "event", "event_at", "transaction_id", "run_name", "quantity",
        F.col("so_far").alias("received_so_far"))


def early_finalization_audit(run_log: DataFrame, lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Lines that committed runs finalized before all their material had arrived.

    Receipts count from when they happened, however late they were recorded, and one at
    the very time of the run counts as before it. A line appears once per run that
    finalized it too early.
    """
    finalized = committed_line_events(run_log, ("FINALIZED",)).drop("event")
    ordered = lines.where("ordered_qty IS NOT NULL").select("line_id", "order_id", "ordered_qty", "finalized").join(
        finalized.select("line_id").distinct(), "line_id", "left_semi")
    events = with_other_events(receipts(movements).where("event_at IS NOT NULL").drop("transaction_id"), finalized)
    then = F.col("so_far")
    # Receipts have no run name, so they sort before runs of the same time.
    return with_running_totals(events, ordered, ["run_name"]).where("run_name IS NOT NULL").where(then < F.col("ordered_qty")).select(
        "run_name", "line_id", "order_id", F.col("event_at").alias("run_at"), "ordered_qty", then.alias("received_then"),
        (F.col("ordered_qty") - then).cast("decimal(29,4)").alias("missing_then"),
        (F.col("whole") - then).cast(TOTAL).alias("received_since"), "finalized")
