"""Runs of lines that already stand earlier in the corpus, by winnowing.

A run is long enough with ``words`` words, be it a single line, or with ``run``
lines, however short.  Blank lines between its lines belong to a run but count for
nothing.  Every line opens and closes a shortest such run, none of more than
``run`` lines, and these cover any longer run that two places share.

The shortest runs are the windows of the winnowing: the line with the smallest
hash in each is its fingerprint, which any copy of the run has too.  Runs whose
fingerprint stands at one place only are out.  The others are extended to whole
runs and brought together by these; all but the first place are deleted, and
overlapping runs join into one longer deletion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.llm.shared import ROW_KEY, keyed, once, packed, stored

#: Words stand between blanks.
WORD = r"[^\x20\x09-\x0D]+"
#: In scripts without blanks, two Chinese or Japanese characters or four of Thai, Lao, Burmese or Khmer count as one.
UNSPACED_WORD = (
    r"[\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF]{1,2}|[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF]{1,4}"
    r"|[^\x20\x09-\x0D\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF]+"
)


def word_count(line: Column) -> Column:
    """The slow pattern only reads lines with a character from the first to the last of these scripts."""
    return F.when(line.rlike(r"[\u0E00-\uFAFF]"), F.regexp_count(line, F.lit(UNSPACED_WORD))).otherwise(F.regexp_count(line, F.lit(WORD)))


def repeated_lines(docs: DataFrame, run: int = 3, words: int = 20) -> DataFrame:
    """``(row keys, repeated)``: places (from 0) of lines to delete, for documents that have any."""

    def runs_of(lines: Column) -> Column:
        def enough(start: Column, size: int) -> Column:
            if size in (0, run):
                return F.lit(size == run)
            return sum((F.get(lines, start + k)["words"] for k in range(1, size)), F.get(lines, start)["words"]) >= words

        def shortest(start: Column, size: int) -> Column:
            """The run, unless it is too short or stays long enough without its first and without its last line."""
            longer = enough(start, size - 1) & enough(start + 1, size - 1)
            return F.when((start >= 0) & (start + size <= F.size(lines)) & enough(start, size) & ~longer, F.struct(F.slice(lines, start + 1, size).alias("run")))

        starts = F.sequence(F.lit(0), F.size(lines) - 1)
        return F.filter(F.flatten(F.transform(starts, lambda i: F.array(*(shortest(i, k) for k in range(1, run + 1))))), lambda x: x.isNotNull())

    lines = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(F.xxhash64(x).alias("hash1"), F.hash(x).alias("hash2"), word_count(x).alias("words"), i.alias("at")),
    )
    filled = F.filter(lines, lambda x: x["words"] > 0)
    runs = docs.where("text is not null").select("doc_id", *ROW_KEY, F.inline(once(filled, runs_of)))
    # Lines compare by their first hash first.
    mark = F.array_min("run")
    runs = stored(
        runs.select(
            "doc_id", *ROW_KEY, F.get("run", F.lit(0))["at"].alias("start"), F.element_at("run", -1)["at"].alias("end"),
            F.xxhash64("run.hash1").alias("run1"), F.hash("run.hash2").alias("run2"),
            mark["hash1"].alias("finger"), F.xxhash64(*ROW_KEY, mark["at"]).alias("finger_at"),
        ),
        "line_runs",
    )
    again = runs.groupBy("finger").agg(F.min("finger_at").alias("one"), F.max("finger_at").alias("other")).where("one < other")
    runs = runs.join(again.select("finger"), "finger", "left_semi")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *ROW_KEY, "start")
    key = ["run1", "run2"]
    first = runs.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(first, key).where(place > F.col("first"))
    covered = F.flatten(F.collect_set(F.sequence("start", "end")))
    return later.groupBy(*ROW_KEY).agg(F.array_distinct(covered).alias("repeated"))


def without_repeated_lines(docs: DataFrame, run: int = 3, words: int = 20) -> DataFrame:
    """``docs`` with later copies of consecutive lines taken out of ``text``, from ``run`` lines or ``words`` words on.

    Places count in order of ``doc_id``, then within the text; rows without
    ``doc_id`` come last, and rows that share one go by their text's hash.  Equal
    rows are one document and keep the same lines.  Every row stays, also one
    that loses all its lines (its text is then empty); null texts stay null.
    Adds ``n_lines`` and ``n_lines_removed``; other columns pass through unless
    they have these names.
    """
    rows = packed(docs).join(repeated_lines(keyed(docs), run, words), ROW_KEY, "left")
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated"))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(once(lines, lambda x: F.array_join(F.transform(kept, lambda i: x[i]), "\n")))
    counts = {"n_lines": F.size(lines), "n_lines_removed": F.size("repeated")}
    return rows.select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in counts),
        *(F.coalesce(n, F.lit(0)).cast("long").alias(c) for c, n in counts.items()),
    )
