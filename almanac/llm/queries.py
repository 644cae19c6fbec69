"""The corpus operators applied to a folder of tables, one function a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.decontamination import benchmark_hits
from almanac.llm.ftrl import in_training
from almanac.llm.language import languages
from almanac.llm.linededup import without_repeated_lines
from almanac.llm.minhash import near_duplicates
from almanac.llm.nearest import top_products
from almanac.llm.phrases import collocations
from almanac.llm.pieces import with_ids_and_text
from almanac.llm.quality import quality_scores
from almanac.llm.search import search
from almanac.llm.sharding import assign_shards
from almanac.llm.substrings import without_repeated_passages
from almanac.llm.toxicity import toxicity_scores
from almanac.llm.vectors import near_vectors
from almanac.session import ship_package
from almanac.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles."""
    ship_package(spark)
    return near_duplicates(read_table(spark, tables, "documents"), size=2)


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later copies of runs of lines."""
    cut = without_repeated_lines(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_lines", "n_lines_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    hits = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without words of twenty-word passages that stand earlier."""
    ship_package(spark)
    cut = without_repeated_passages(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, each shard holding at most 16 MB of text."""
    return assign_shards(read_table(spark, tables, "documents"), limit=16 << 20).select("doc_id", "shard", "n_bytes")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    ship_package(spark)
    coded = with_ids_and_text(read_table(spark, tables, "documents"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    ship_package(spark)
    return near_vectors(read_table(spark, tables, "embeddings"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    ship_package(spark)
    scores = toxicity_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scores.select("doc_id", (~in_training()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document's text, learned from four fifths of them."""
    ship_package(spark)
    found = languages(read_table(spark, tables, "documents"))
    return found.select("doc_id", (~in_training()).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document by two co-trained views; good from a score of 0.5."""
    ship_package(spark)
    scores = quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    good = (F.col("quality_score") >= 0.5).cast("int")
    return scores.select("doc_id", (~in_training()).alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in all documents."""
    ship_package(spark)
    return collocations(read_table(spark, tables, "documents"), least=30, share=80, best=2000)


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    ship_package(spark)
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), best=20)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    ship_package(spark)
    vectors = read_table(spark, tables, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"), best=10)
