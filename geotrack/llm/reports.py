"""The corpus operators applied to the tables of a folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.llm import (
    chat_format, decontamination, html_extraction, language_id, line_dedup, near_duplicates, passage_dedup,
    quality, sharding, source_mix, token_alignment, turn_repair,
    vector_search,
)
from geotrack.llm.labelled_pages import labelled_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(id_col: str, parts: int):
    """Fixed part (0 to parts - 1) that a row belongs to, for keeping rows out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, words inside benchmark passages, items found, and the verdict."""
    hits = decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"), "spans")


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document: five-word shingles, Jaccard 0.8 or more."""
    return near_duplicates.similar_documents(_table(spark, folder, "documents"))


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Language samples learned from four fifths of the labelled documents."""
    return language_id.learn(docs.where(_part("doc_id", 5) != 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one in five is held out of the learning."""
    docs = _table(spark, folder, "documents")
    return (language_id.identify(docs, language_samples(docs))
            .select("doc_id", (_part("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "margin", "accepted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one in four is held out of the learning."""
    labels = _table(spark, folder, "labels").where(_part("doc_id", 4) != 2)
    return quality.score_documents(_table(spark, folder, "documents"), labels).select(
        "doc_id", (_part("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return passage_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", F.col("size").alias("n_bytes"), F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of every document under two public tokenizers, and how common its links are."""
    return token_alignment.align_tokens(_table(spark, folder, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def conversation_digests(events: DataFrame) -> DataFrame:
    """Rendered conversations of an event log, with digests of what is read back from them."""
    chats = chat_format.render(chat_format.fold_messages(events))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: chat_format.unescape(s["text"])), "")
    return (chats.withColumn("turns", chat_format.read_turns(F.col("formatted"))).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"), "formatted"))


def repair_digests(turns: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of all known conversations."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return turn_repair.repair_conversations(turns, known).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, on components in units of 1/1024."""
    finite = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, grid).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2 and 1 in turn."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return source_mix.mix_sources(_table(spark, folder, "documents"), source_weights).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    model = html_extraction.train(labelled_pages())
    return html_extraction.extract(_table(spark, folder, "pages"), model).withColumn("n_chars", F.length("text").cast("bigint"))
