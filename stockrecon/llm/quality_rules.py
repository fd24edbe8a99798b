"""Quality rules: counts per document and robust multivariate outliers.

Counts of words, symbols and repetition become a vector of transformed statistics.
For every language and source, the minimum-covariance-determinant estimate finds
the centre and spread of the bulk of its documents: start from medians, then
concentrate again and again on the `core` share of documents that are nearest by
Mahalanobis distance, which never raises the determinant. Documents far from that
bulk are rejected. Groups too small for an estimate are pooled, first within their
language. All of it is aggregation and joins on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import null_safe_hash, small_side, stored, words

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"

#: Key of the pool of small groups whose languages are small too.
REST = 0

#: Smallest spread of each statistic. Most clean documents share the value 0 in the
#: last three, and a spread of 0 would reject every document that differs at all.
STATISTICS = {"word_length": 0.04, "symbol_rate": 0.06, "repeat_rate": 0.08, "line_rate": 0.06}


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows of five that occur twice or more in `tokens`.

    Every step is a column of its own. An expression used inside a lambda would be
    computed again for each element.
    """
    starts = F.sequence(F.lit(0), F.size("tokens") - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col("tokens"), i + k) for k in range(WINDOW)]))
    rows = rows.withColumn("hashes", F.when(F.size("tokens") > WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
    # In hash order, equal windows are neighbours.
    rows = rows.withColumn("placed", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(F.col("placed"), i)["hash"] == x["hash"], F.lit(False))

    repeated = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words"), at.alias("last")),
        lambda acc: acc["words"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, keys of language and source and of language, and the base counts of every whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id", null_safe_hash(F.col("lang"), F.col("source")).alias("group_key"),
        null_safe_hash(F.col("lang")).alias("lang_key"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        words(F.col("text")).alias("tokens"), lines.alias("lines"))
    return _with_repeated_words(rows).select(
        "doc_id", "group_key", "lang_key", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
    ).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def statistics(counts: DataFrame) -> DataFrame:
    """The transformed vector. Fifty average words steady the mean length of short texts."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return counts.withColumns({
        "word_length": F.log((F.col("word_chars") + 300) / (F.col("n_words") + 50)),
        "symbol_rate": F.sqrt(F.col("n_symbols") / (n + 50)),
        "repeat_rate": F.sqrt(F.col("n_repeat_words") / (n + 50)),
        "line_rate": F.sqrt(F.col("n_dup_lines") / (n + 50)),
    })


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(STATISTICS)) for j in range(i + 1)]


def _factor(estimates: DataFrame) -> DataFrame:
    """Cholesky factor f_i_j of the covariance c_i_j, one column at a time."""
    for i, j in _pairs():
        rest = F.col(f"c_{i}_{j}")
        for k in range(j):
            rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
        estimates = estimates.withColumn(f"f_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}"))
    keep = ["group_key", *[f"m_{i}" for i in range(len(STATISTICS))], *[f"f_{i}_{j}" for i, j in _pairs()]]
    return estimates.select(*keep, *[c for c in ("scale", "n") if c in estimates.columns])


def _distance(rows: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance, by forward substitution through the factor."""
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"f_{i}_{k}") * F.col(f"y_{k}")
        rows = rows.withColumn(f"y_{i}", rest / F.col(f"f_{i}_{i}"))
    return rows.withColumn("distance", sum(F.col(f"y_{i}") ** 2 for i in range(len(STATISTICS))))


def _moments(rows: DataFrame) -> DataFrame:
    names = list(STATISTICS)
    spread = {(i, j): F.covar_pop(names[i], names[j]) for i, j in _pairs()}
    return rows.groupBy("group_key").agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
        *[(value + (STATISTICS[names[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
          for (i, j), value in spread.items()],
    )


def robust_estimates(vectors: DataFrame, core: float, steps: int) -> DataFrame:
    """Centre, Cholesky factor and scale of the bulk of each group."""
    names = list(STATISTICS)
    medians = vectors.groupBy("group_key").agg(
        *[F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(names)],
        *[(F.percentile_approx(name, 0.75) - F.percentile_approx(name, 0.25)).alias(f"q_{i}")
          for i, name in enumerate(names)],
    )
    estimates = medians.withColumns({
        f"c_{i}_{j}": (F.col(f"q_{i}") / 1.349) ** 2 + STATISTICS[names[i]] ** 2 if i == j else F.lit(0.0)
        for i, j in _pairs()
    })
    estimates = stored(_factor(estimates))
    for _ in range(steps):
        measured = _distance(vectors.join(small_side(estimates), "group_key"))
        cut = stored(measured.groupBy("group_key").agg(F.percentile_approx("distance", core).alias("cut")))
        nearest = measured.join(small_side(cut), "group_key").filter("distance <= cut")
        estimates = stored(_factor(_moments(nearest)))
    # Scale the distances so that their median is that of the chi-square law with four degrees.
    scale = _distance(vectors.join(small_side(estimates), "group_key")).groupBy("group_key").agg(
        F.greatest(F.percentile_approx("distance", 0.5) / 3.357, F.lit(1.0)).alias("scale"), F.count("*").alias("n")
    )
    return stored(estimates.join(scale, "group_key"))


def _pooled(vectors: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(vectors to judge, vectors to learn from), with the key of the group that each is judged in.

    Both are read from storage, because every concentration step reads them again.
    """
    sizes = stored(vectors.groupBy("group_key", "lang_key").agg(F.count_if(~F.col("base_failed")).alias("n")))
    pools = sizes.filter(F.col("n") < least).groupBy("lang_key").agg(F.sum("n").alias("pool_n"))
    keys = stored(sizes.join(pools, "lang_key", "left").select(
        "group_key", "n",
        F.when(F.col("n") >= least, F.col("group_key")).when(F.col("pool_n") >= least, F.col("lang_key"))
        .otherwise(F.lit(REST)).alias("judged_in")))
    vectors = stored(vectors.join(small_side(keys.drop("n")), "group_key").withColumn("group_key", F.col("judged_in")).drop(
        "judged_in", "lang_key"))
    learned = vectors.filter("NOT base_failed")
    rest = keys.filter(F.col("judged_in") == REST).agg(F.sum("n")).first()[0]
    if rest is not None and rest < least:  # what is left is too little even together, so it is held against all documents
        learned = learned.filter(F.col("group_key") != REST).union(learned.withColumn("group_key", F.lit(REST)))
    return vectors, learned


def judge_quality(
    docs: DataFrame, core: float = 0.75, steps: int = 4, cutoff: float = 30.0, least: int = 30
) -> DataFrame:
    """Base counts, base verdict, robust distance and final verdict per document.

    `core` is the share of documents the estimate rests on, `steps` the number of
    concentration steps and `cutoff` the squared distance from which a document is
    rejected. Groups with fewer than `least` documents that pass the base rules say
    too little about their bulk, so the small groups of a language are judged together.
    Where those are too few as well, they are judged together over all languages, and
    if that is still too few, against the bulk of all documents. Only if the whole table
    has fewer than `least` such documents is the distance null, and the base rules
    decide alone. A null text counts as empty and fails the base rules. Null
    languages and sources form groups of their own. Repeated rows are judged one by
    one. Extra columns are ignored. An empty table gives no rows.
    """
    vectors, learned = _pooled(stored(statistics(text_counts(docs))), least)
    estimates = robust_estimates(learned, core, steps)
    judged = _distance(vectors.join(small_side(estimates.filter(F.col("n") >= least)), "group_key", "left"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") / F.col("scale") <= cutoff, F.lit(True))).alias("kept"),
        (F.col("distance") / F.col("scale")).alias("distance"),
    )
