"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns token ids.  ``run`` writes every stage's
result as a table in the session's shared work folder before the next one reads
it, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.decontamination import without_benchmark
from almanac.llm.linededup import without_repeated_lines
from almanac.llm.minhash import near_duplicates
from almanac.llm.pieces import with_ids_and_text
from almanac.llm.quality import quality_scores
from almanac.llm.shared import ROW_KEY, packed, stored
from almanac.session import ship_package
from almanac.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    ship_package(spark)
    return quality_scores(docs, read_table(spark, tables, "labels")).where("quality_score >= 0.5").select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without runs of lines that stand earlier; ``n_chars`` follows the text."""
    cut = without_repeated_lines(docs)
    shorter = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the one with the smallest ``doc_id``, of each group of near duplicates.

    Rows of equal ``doc_id`` and text are one document.  Those without ``doc_id``
    go by a large number from their text, so copies with an id are preferred.
    """
    ship_package(spark)
    stand_in = F.xxhash64("row.text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = F.coalesce(F.col("row.doc_id").cast("long"), stand_in).alias("known_id")
    rows = stored(packed(docs).groupBy(*ROW_KEY).agg(F.min("row").alias("row")).select(known, "row"), "distinct-documents")
    found = near_duplicates(rows.select(F.col("known_id").alias("doc_id"), "row.text"))
    copies = found.where("not kept").select(F.col("doc_id").alias("known_id")).distinct()
    return rows.join(copies, "known_id", "left_anti").select("row.*")


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    return without_benchmark(docs, read_table(spark, tables, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ship_package(spark)
    return with_ids_and_text(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate removal", unlike_documents),
    ("benchmark decontamination", unseen_in_benchmarks),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
