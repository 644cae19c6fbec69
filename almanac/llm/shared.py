"""Steps that several corpus operators share: durable tables and components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the session's shared work folder and read back.

    Later steps reread the files instead of recomputing, also after executors
    are lost, and Spark knows the table's true size when it plans joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id reachable.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each
    round hangs ids from the smallest neighbour known so far, until nothing
    changes.  Hubs with many links are only ever summed up by ``min``.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(hung.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


#: Identify a row by its id and text, so that missing and repeated ids stay apart.
ROW_KEY = ["row_key1", "row_key2"]


def row_keys() -> list:
    return [F.xxhash64("doc_id", "text").alias("row_key1"), F.hash("text", "doc_id").alias("row_key2")]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the never-null columns ``ROW_KEY``; equal rows share them."""
    return docs.select("doc_id", "text", *row_keys())


def packed(docs: DataFrame) -> DataFrame:
    """Every row as one column ``row``, beside ``ROW_KEY``, so that no column name can clash."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *row_keys())


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, even where ``use`` repeats it for every element of a list."""
    return F.transform(F.array(value), use)[0]
