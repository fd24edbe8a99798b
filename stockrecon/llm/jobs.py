"""Corpus jobs over a folder of tables, each `(spark, root) -> DataFrame`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    collocations,
    decontamination,
    html_text,
    language,
    language_model,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    suffix_dedup,
)
from .common import read, word_count


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base verdict and robust outlier verdict of every document."""
    return quality_rules.judge_quality(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, also with changed numbers, names or units."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_key")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix at the target weights takes."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixing.mix(docs, size=F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source", "copies")


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in the shard of every document, eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = _fold(4) == 2
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Chance that every document is of good quality; a third of the labels is held out from learning."""
    held_out = _fold(3) == 1
    labels = read(spark, root, "labels").filter(~held_out)
    scored = quality_model.score_quality(read(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under unigram and hidden Markov models; a tenth is held out."""
    held_out = _fold(10) == 0
    scored = language_model.score_texts(read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document when strings of 50 bytes that an earlier one holds are removed."""
    return suffix_dedup.remove_repeats(read(spark, root, "documents")).drop("kept")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of every language whose parts meet most above chance."""
    return collocations.mine_phrases(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, root, "pages"))
