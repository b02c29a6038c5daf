"""From raw documents to balanced shards of a training corpus.

Each stage takes (spark, docs, folder of tables) and returns what the next one
works on. ``run`` writes every stage's result as Parquet below the session's
checkpoint folder and reads it again, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrack.llm import decontamination, language_id, near_duplicates, sharding, source_mix
from geotrack.llm.reports import language_samples, source_weights
from geotrack.session import work_dir

SHARDS = 16


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that fit two languages equally well."""
    return language_id.with_known_language(docs, language_samples(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample the documents of each source to its target weight."""
    return source_mix.repeated_documents(docs, source_weights)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix with its shard and its slot there."""
    return sharding.sharded_records(docs, SHARDS)


STAGES = [
    ("language_id", with_known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
