"""Folders of headed CSV files, read as lines and bound by each file's own header.

Files may order or extend their columns differently.  Spark splits large files
between tasks; a line's place is its file, the block that it was read in and its
turn in that block, which orders lines without numbering whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.sequence import SEQ, SOURCE
from almanac.session import new_work_dir

#: Stands in no line, so that the reader leaves lines whole.
NO_SEPARATOR = "\u0001\u0002"


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``feed, line_no, line`` with line 1 of every file; ``feed`` is the file's path.

    The lines are kept as a small table, as a job needs them more than once.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("feed"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("turn"),
        F.col("value").alias("line"),
    )
    first = lines.where("block = 0").groupBy("feed").agg(F.min_by("line", "turn").alias("line"))
    table = new_work_dir(spark, "csv_headers")
    first.select("feed", F.lit(1).alias("line_no"), "line").write.parquet(table)
    return spark.read.parquet(table)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``feed, line_no, line_id, line`` for the lines after each header.

    ``line_id`` is a line's place: ``_source`` orders by file name, then by the
    blocks of a large file, and ``_seq`` within a block.
    """
    lines = spark.read.schema("line string").csv(path, header=True, sep=NO_SEPARATOR, quote="", escape="", lineSep="\n", nullValue="\u0001")
    lines = lines.select("line", "_metadata", F.monotonically_increasing_id().alias("line_no"))
    block = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    source = F.concat_ws("\u0000", "_metadata.file_name", "_metadata.file_path", block)
    place = F.struct(source.alias(SOURCE), F.col("line_no").alias(SEQ))
    return lines.select(F.col("_metadata.file_path").alias("feed"), "line_no", place.alias("line_id"), "line")
