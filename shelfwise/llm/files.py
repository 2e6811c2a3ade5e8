"""Binary files written by Spark and read by byte range.

Spark's text writer writes string bytes as they are, so binary rows cast to
string become files of any format.  Its commit protocol keeps files of failed
or repeated tasks out, on every file system that Spark writes to.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, column: str, path: str, separator: bytes) -> None:
    """Write a binary column, one file per partition in row order, with ``separator`` after each value."""
    (
        rows.select(F.col(column).cast("string").alias("value"))
        .write.option("encoding", "ISO-8859-1")
        .option("lineSep", separator.decode("latin-1"))
        .option("compression", "none")
        .text(path)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """path and length of the non-empty files of a folder, one file per task; their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    files = files.filter("length > 0")
    return files.repartition(max(1, files.count()))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file by the URI that Spark gives, for reads at any offset."""
    files, path = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return files.open_input_file(path)
