"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source the documents are
sorted by key in ranges (the key's leading bits), prefix sums of their word
counts are put together from range totals, and the source is cut where its
budget ends. A budget above the source's own size repeats the source for as
many whole epochs as fit and cuts the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from stockrecon.functions.numbering import number_rows

from .common import null_safe_hash, packed, stored, word_count

#: Key ranges per source. A source of three thousand million rows sorts under a million rows a range.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Words to take from each source, from a table (source, source_size).

    Sources are ordered by code point, null last, and take the weights in turn.
    Together they get as many words as all sources hold. None gets more than
    `max_epochs` times its size: what it cannot take goes to the others by weight,
    so the rest share one level of words per weight.
    """
    ranked = number_rows(
        sizes.withColumn("nameless", F.col("source").isNull()), ["nameless", "source"], 0, "place"
    ).withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")),
    ).withColumn("room", max_epochs * F.col("source_size"))
    level = shared_level(ranked)
    target = F.col("room") if level is None else F.least("room", F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def shared_level(ranked: DataFrame) -> float | None:
    """Words per weight of the sources that do not reach their room; None if all do.

    The sources that stop at their room are those with the least room per weight.
    Running sums find where they end: over bands of room per weight (64 for each
    doubling, so a few thousand at most) and then over the values within a band.
    """
    stop = F.col("room") / F.col("weight")
    sums = [F.sum(name).alias(name) for name in ("room", "weight", "source_size")]
    stops = ranked.groupBy(stop.alias("stop")).agg(*sums).withColumn("band", F.floor(F.log2(F.col("stop") + 1) * 64))

    def earlier(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))

    bands, everything = Window.orderBy("band"), Window.partitionBy()
    rest = stops.groupBy("band").agg(*sums).select(
        "band",
        (F.sum("source_size").over(everything) - earlier("room", bands)).alias("words_left"),
        (F.sum("weight").over(everything) - earlier("weight", bands)).alias("weight_left"),
    )
    inside = Window.partitionBy("band").orderBy("stop")
    # The weight left includes the source's own, whatever rounding does to the difference.
    level = (F.col("words_left") - earlier("room", inside)) / F.greatest(
        F.col("weight_left") - earlier("weight", inside), "weight")
    return (
        stops.join(rest, "band").select("stop", level.alias("level")).where("level < stop")
        .agg(F.min_by("level", "stop")).first()[0]
    )


def mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Each input row as `row`, with size, source_size, target, copies and taken.

    `copies` says how often the mix holds the document and `taken` the words that
    makes. A document on the cut is taken if more than half of it lies before the cut.
    Null texts have size 0; empty documents lie on no side of a cut and are taken as
    often as the document before them. Repeated rows are separate documents. Null is
    a source of its own. An empty table gives an empty mix. Columns besides doc_id,
    source and text stay inside `row`.
    """
    size = word_count(F.col("text")) if size is None else size
    keyed = docs.select(
        packed(docs).alias("row"),
        size.cast("long").alias("size"),
        F.col("source"),
        null_safe_hash(F.col("source")).alias("source_key"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = stored(keyed.groupBy("source_key", "range").agg(
        F.first("source").alias("source"), F.sum("size").alias("range_size")
    ))
    sizes = ranges.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("range_size").alias("source_size")
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, max_epochs).select(
        null_safe_hash(F.col("source")).alias("source_key"), "source_size", "target"
    )
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.select("source_key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
        .join(targets, "source_key")
    )
    inside = (
        Window.partitionBy("source_key", "range").orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    return (
        keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, ["source_key", "range"])
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("copies", F.col("epochs") + (middle < F.col("rest")).cast("long"))
        .select("row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the input's columns."""
    return (
        mix(docs, **options)
        .filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
