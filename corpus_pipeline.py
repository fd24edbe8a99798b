"""A corpus pipeline: documents in, a sharded training mix out.

Every stage takes (spark, docs, sf_dir) and returns the documents it keeps. Its rows
are written as Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm import decontamination, language, mixing, sharding, simhash
from stockrecon.llm.common import checkpoint_folder, read


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the classifier cannot tell."""
    return language.with_known_language(docs, language.train(docs))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut each source to its share of the words."""
    return mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in one of eight shards of equal row counts; `shard` and `slot` replace columns of that name."""
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return sharding.assign_shards(docs).select(*kept, "shard", "slot")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_per_group),
    ("decontamination", no_benchmarks),
    ("mixing", target_mix),
    ("sharding", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the results stay in a new folder under spark.checkpoint.dir."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
