"""Documents that hold passages of benchmark items, by a prefix-filtered join.

A benchmark item counts as found where ``size`` of its consecutive words stand
in a document.  Such a window is there only if each of its words is, so one
prefix token decides where to look: the window's rarest word over all
documents.  Document words join on these tokens alone; the token's place in the
window gives the only possible start, which must leave room for the whole
window, and the words there are then compared one by one.

The join needs no hint: the benchmark's windows are stored first, so Spark
knows their true size and sends them to the tasks or shuffles accordingly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.shared import ROW_KEY, keyed, once, packed, stored

#: Digits, ASCII letters and everything beyond ASCII.  Java matches this many times faster than the same set by exclusion.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"


def word_list(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def folded(words: Column) -> Column:
    """Words with A-Z as a-z and other letters as they are."""
    return F.transform(words, lambda w: F.translate(w, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``(window, items)``: each distinct window of words with the items that hold it."""
    words = items.select("item_id", folded(word_list("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def prefix_tokens(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The windows with their rarest word over all documents and its place in the window."""
    vocabulary = stored(windows.select(F.explode("window").alias("word")).select(F.lower("word").alias("token")).distinct(), "vocabulary")
    seen = docs.select(F.explode(word_list("text")).alias("word")).select(F.lower("word").alias("token"))
    counts = stored(seen.join(vocabulary, "token").groupBy("token").agg(F.count("*").alias("n")), "word_counts")
    placed = windows.select("window", "items", F.posexplode("window").alias("place", "word")).withColumn("token", F.lower("word"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "token", "place")).alias("rarest")
    chosen = placed.join(counts, "token", "left").groupBy("window").agg(rarest, F.first("items").alias("items"))
    return chosen.select("window", "items", "rarest.token", "rarest.place")


def with_candidates(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """The packed rows with ``maybe``: where windows could stand, null where no prefix token does."""
    own = keyed(docs)
    windows = stored(prefix_tokens(stored(item_windows(items, size), "windows"), own), "windows")
    words = own.select(*ROW_KEY, F.posexplode(word_list("text")).alias("at", "word"))
    start = F.col("at") - F.col("place")
    maybe = words.withColumn("token", F.lower("word")).join(windows, "token").where(start >= 0)
    maybe = maybe.groupBy(*ROW_KEY).agg(F.collect_set(F.struct(start.alias("start"), "window", "items")).alias("maybe"))
    return packed(docs).join(stored(maybe, "candidates"), ROW_KEY, "left")


def holds(words: Column, x: Column) -> Column:
    """Whether the candidate ``x`` is really there: room for its window, and the same words."""
    length = F.size(x["window"])
    return (x["start"] + length <= F.size(words)) & (F.slice(words, x["start"] + 1, length) == x["window"])


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``doc_id, n_words, hit_words, item_ids`` for each row of ``docs(doc_id, text)``.

    ``hit_words`` lists the places (from 0) of words inside any window of an
    item of ``items(item_id, text)``, ``item_ids`` the items found, as sorted
    text.  An item of fewer than ``size`` words is one window; one without words
    is never found.  A null or blank text has no words and no hits.  Rows
    without ``doc_id`` or with a repeated one are judged by their own text; an
    item without ``item_id`` still marks words but is not listed.  Other columns
    are ignored.
    """
    rows = with_candidates(docs.select("doc_id", "text"), items, size)

    def judged(words: Column) -> Column:
        found = F.when(F.col("maybe").isNotNull(), once(folded(words), lambda own: F.filter("maybe", lambda x: holds(own, x))))
        return F.struct(F.size(words).alias("n"), found.alias("found"))

    rows = rows.select("row.doc_id", once(word_list("row.text"), judged).alias("judged"))
    n_words = F.greatest(F.coalesce("judged.n", F.lit(0)), F.lit(0)).cast("long")
    listed = lambda part, kind: F.coalesce(
        F.array_sort(F.array_distinct(F.flatten(F.transform("judged.found", part)))), F.array().cast(f"array<{kind}>")
    )
    places = listed(lambda x: F.sequence(x["start"], x["start"] + F.size(x["window"]) - 1), "int")
    return rows.select("doc_id", n_words.alias("n_words"), places.alias("hit_words"), listed(lambda x: x["items"], "string").alias("item_ids"))


def without_benchmark(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The rows that hold no window of a benchmark item, with all their columns."""
    found = once(folded(word_list("row.text")), lambda words: F.exists("maybe", lambda x: holds(words, x)))
    rows = with_candidates(docs, items, size)
    return rows.where(F.col("maybe").isNull() | ~F.when(F.col("maybe").isNotNull(), found)).select("row.*")
