"""Benchmark decontamination by canonical templates.

Numbers, units and names become typed placeholders, so a question keeps its
template when somebody changes its parameters. Five-word template windows of
documents and benchmark items meet in a hash join. A run of matching windows
counts only if its slots are consistent: wherever the item repeats a value, the
document must repeat its own value too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_side, stored

WINDOW = 5

# What separates words: white space, quotes and brackets, and punctuation that no letter or digit follows.
_BETWEEN = (
    r"""(?:[\x20\x09-\x0D"()\[\]{}<>\u201C-\u201F\u00AB\u00BB]|[.,;:!?'\u2018\u2019\u2026](?![\p{L}\d\x01])"""
    r"""|['\u2018\u2019](?<![\p{L}\d].))+""")

#: Words that are units after a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l s min h ms hours hour minutes minute seconds second days day "
    "weeks week years year meters metres miles feet inches grams kilograms pounds litres liters dollars euros cents "
    "percent degrees"
).split()

NUMBER, UNIT, NAME = "\u0001n", "\u0001u", "\u0001p"


def template(text: Column) -> Column:
    """The text with placeholders, word for word. A name is a capitalised word within a sentence."""
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\d,][\x20\x09-\x0D]\p{Lu})\p{Ll}+", NAME)
    numbered = F.regexp_replace(named, r"\d(?:[\d.,:/]*\d)?", NUMBER)
    units = rf"({NUMBER}[\x20\x09-\x0D]+)(?i:{'|'.join(UNITS)})(?![\p{{L}}\d])"
    return F.regexp_replace(numbered, units, f"$1{UNIT}")


def _words(text: Column) -> Column:
    """The words of a text without the punctuation around them."""
    return F.array_remove(F.split(text, _BETWEEN), "")


def _window_hash(at: Column) -> Column:
    return F.xxhash64(*[F.get(F.col("template"), at + k) for k in range(WINDOW)])


def _windows(texts: DataFrame, keys: list[str], cut: Column) -> DataFrame:
    """One row per template window of (keys, text), with the fields that `cut` makes.

    The outer form of explode keeps Spark from testing the array's size early, which
    would split the text once more.
    """
    return (
        texts.select(*keys, _words(F.col("text")).alias("tokens"), _words(template(F.col("text"))).alias("template"))
        .select(*keys, F.explode_outer(F.when(F.size("template") >= WINDOW, cut)).alias("window"))
        .filter("window IS NOT NULL")
    )


def window_hashes(texts: DataFrame, *keys: str) -> DataFrame:
    """Rows (keys, hash), one per template window."""
    starts = F.sequence(F.lit(0), F.size("template") - WINDOW)
    return _windows(texts, list(keys), F.transform(starts, _window_hash)).withColumnRenamed("window", "hash")


def window_slots(texts: DataFrame, *keys: str) -> DataFrame:
    """Rows (keys, at, hash, words, template), one per template window."""
    starts = F.sequence(F.lit(0), F.size("template") - WINDOW)
    cut = F.transform(starts, lambda i: F.struct(
        i.alias("at"), _window_hash(i).alias("hash"), F.slice("tokens", i + 1, WINDOW).alias("words"),
        F.slice("template", i + 1, WINDOW).alias("template")))
    return _windows(texts, list(keys), cut).select(*keys, "window.*")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Rows (item_id, hash, counts_as, item_at, item_words, item_template) of all template windows of the items.

    In running text the first word of an item can look like a name. So the first window
    is there in that form too, and counts as the window of the item as it stands.
    """
    texts = benchmark.select("item_id", F.xxhash64("text").alias("item_text"), "text").distinct()
    plain = stored(window_slots(texts, "item_id", "item_text").withColumn("counts_as", F.col("hash")))
    inside = texts.filter(F.col("text").rlike(r"^[\x20\x09-\x0D]*\p{Lu}\p{Ll}")).withColumn(
        "text", F.concat(F.lit("a "), F.regexp_replace("text", r"^[\x20\x09-\x0D]+", "")))
    named = window_slots(inside, "item_id", "item_text").filter("at = 1").withColumn("at", F.lit(0)).join(
        plain.filter("at = 0").select("item_text", "counts_as").distinct(), "item_text")
    return stored(plain.unionByName(named).select(
        "item_id", "hash", "counts_as", F.col("at").alias("item_at"), F.col("words").alias("item_words"),
        F.col("template").alias("item_template")))


def _plain_words(text: Column) -> Column:
    return F.transform(_words(text), F.lower)


def short_leaks(texts: DataFrame, benchmark: DataFrame, shortest: int = 2) -> DataFrame | None:
    """Pairs of (doc_id, text_key, text) and items too short for a template window; None without such items.

    So few words leave no room for changed values: the document must hold all words of the
    item in a row, in any letter case.
    """
    items = benchmark.filter(F.size(_words(template(F.col("text")))) < WINDOW).select(
        "item_id", _plain_words(F.col("text")).alias("words")).filter(F.size("words") >= shortest).distinct()
    lengths = sorted(row[0] for row in items.select(F.size("words")).distinct().collect())  # a few small numbers
    if not lengths:
        return None

    def runs_of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("tokens") - n + 1)
        return F.when(F.size("tokens") >= n, F.transform(starts, lambda i: F.slice("tokens", i, n))).otherwise(
            F.array().cast("array<array<string>>"))

    runs = F.flatten(F.array(*[runs_of(n) for n in lengths]))
    return (
        texts.select("doc_id", "text_key", _plain_words(F.col("text")).alias("tokens"))
        .select("doc_id", "text_key", F.explode_outer(runs).alias("words"))
        .join(small_side(items), "words")
        .select("doc_id", "text_key", "item_id", F.lit(1.0).alias("similarity"), F.lit(True).alias("same_values"))
        .distinct()
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (doc_id, text_key, item_id, similarity, same_values) of documents and the items they contain.

    A first join on window hashes finds the documents that hold enough of an item's
    template; only those are cut again, with their words, to compare the slots.
    `similarity` is the share of the item's distinct template windows that the
    document holds in consistent stretches, and at least `least`. `same_values`
    tells a plain copy from one with changed parameters. Null texts hold nothing.
    Items of two to four words count where a document holds them word for word; a single
    word is no passage and is never a leak.
    Repeated documents and repeated items are reported once for each id and text;
    `text_key`, a hash of the text, tells apart texts that share an id or have none.
    Extra columns are ignored. Empty tables give no rows.
    """
    items = _item_windows(benchmark)
    wanted = items.groupBy("item_id").agg(F.count_distinct("counts_as").alias("item_windows"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    candidates = stored(
        window_hashes(texts, "doc_id", "text_key")
        .join(small_side(items.select("item_id", "hash", "counts_as").distinct()), "hash")
        .groupBy("doc_id", "text_key", "item_id").agg(F.count_distinct("counts_as").alias("found"))
        .join(small_side(wanted), "item_id")
        .filter(F.col("found") >= least * F.col("item_windows"))
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item_id", "item_windows")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    suspects = texts.join(small_side(candidates.select("id", "key").distinct()), same, "left_semi")
    slots = F.filter(
        F.transform(
            F.arrays_zip("item_template", "item_words", "words"),
            lambda x: F.when(x["item_template"].startswith("\u0001"),
                             F.struct(x["item_words"].alias("item"), x["words"].alias("doc")))),
        lambda x: x.isNotNull())
    stretches = (
        window_slots(suspects, "doc_id", "text_key").drop("template")
        .join(small_side(items), "hash")
        .groupBy("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("counts_as").alias("hashes"),
             F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"))
        .filter(F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: x["item"]))))
    )
    leaks = (
        stretches.groupBy("doc_id", "text_key", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("hashes")))).alias("found"),
             F.min(F.forall("slots", lambda x: x["item"] == x["doc"])).alias("same_values"))
        .join(small_side(wanted), "item_id")
        .withColumn("similarity", F.col("found") / F.col("item_windows"))
        .filter(F.col("similarity") >= least)
        .select("doc_id", "text_key", "item_id", "similarity", "same_values")
    )
    short = short_leaks(texts, benchmark)
    return leaks if short is None else leaks.unionByName(short)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with their columns."""
    leaks = find_leaks(docs, benchmark, least).select(
        F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_text")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["leaked_id"]) & (F.xxhash64(docs["text"]) == leaks["leaked_text"])
    return docs.join(leaks, same, "left_anti")
