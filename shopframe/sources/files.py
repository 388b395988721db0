"""CSV sources and sinks.

* ``csv_scan``: header CSV with a declared schema (no inference pass over
  the data) and a chosen encoding, for example ISO-8859-1 exports.
* ``csv_folder_union``: a folder of files whose columns may come in different
  orders or be missing; files are aligned by column name and duplicates kept,
  each row tagged with the file it came from.
* ``csv_sink``: header CSV output, timestamps and dates as text.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Lines in a written CSV file. A file whose quoted fields may hold line breaks is read by one task, so files stay small.
LINES_PER_FILE = 250_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read header CSV files with ``schema``; quoted fields may hold commas, quotes and line breaks.

    Each file is read by one task, so a large export should come in several files.
    """
    return (spark.read.schema(schema).option("header", True).option("encoding", encoding)
            .option("escape", '"').option("multiLine", True).csv(path))


#: Options that keep text as it is: quotes doubled, white space, backslashes and line breaks kept.
PLAIN_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _layouts(spark: SparkSession, folder: str, pattern: str, encoding: str) -> DataFrame:
    """Header lines with the files that begin with them.

    The files are read as plain lines by Spark's own reader, so they may lie in any store that Spark reads.
    """
    lines = spark.read.option("pathGlobFilter", pattern).option("encoding", encoding).text(folder)
    # Rows keep their order within a split, so the first row of a file's first split is its header.
    return (lines.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"),
                         F.col("_metadata.file_block_start").alias("split"))
            .where("split = 0").groupBy("path").agg(F.min_by("value", "at").alias("header"))
            .groupBy("header").agg(F.collect_list("path").alias("paths")))


def csv_folder_union(spark: SparkSession, folder: str, pattern: str = "*.csv", encoding: str = "UTF-8") -> DataFrame:
    """All header CSV files of ``folder`` as one all-text table, aligned by header name.

    Files with the same header line are read in one scan, so a thousand monthly files
    with one layout are one job; a column that a layout lacks is null. Every record
    becomes a row, with commas, quotes, white space and line breaks inside quoted
    fields kept; empty fields are null. ``source_file`` holds each row's file name.
    Header lines must not hold line breaks. As with any read, the file names pass through Spark's driver.
    """
    parts = []
    for header, paths in _layouts(spark, folder, pattern, encoding).orderBy("header").toLocalIterator():
        names = next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]))
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        rows = spark.read.schema(schema).options(**PLAIN_TEXT, encoding=encoding, multiLine=True).csv([unquote(path) for path in paths])
        parts.append(rows.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in names],
                                 F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file")))
    if not parts:
        raise FileNotFoundError(f"no {pattern} files in {folder}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def csv_sink(df: DataFrame, path: str, month_cols: list[str] | None = None) -> None:
    """Write header CSV; ``month_cols`` are written as ``yyyy-MM`` text."""
    out = df
    for c in month_cols or []:
        out = out.withColumn(c, F.date_format(F.col(c), "yyyy-MM"))
    out.write.mode("errorifexists").options(header=True, maxRecordsPerFile=LINES_PER_FILE).csv(path)
