"""Writers for the result tables.

* ``write_week_partitioned`` replaces only the week partitions present in the
  new data (dynamic partition overwrite), so re-running an ingest on the same
  input yields the same table and a partial feed leaves other weeks alone.
* ``export_csv`` writes a header row and no index column.
* ``append_table`` appends, never rewriting earlier records.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any error but a missing path is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def changed_weeks(df: DataFrame, path: str, partition_col: str = "week_num") -> DataFrame:
    """The rows of ``df`` in weeks that the table at ``path`` does not hold with exactly the same rows."""
    if not path_exists(df.sparkSession, path):
        return df

    def contents(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        return rows.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(row).alias("content"))

    stored = df.sparkSession.read.parquet(path).select(*df.columns)
    same = contents(df).join(contents(stored), [partition_col, "rows", "content"]).select(partition_col)
    return df.join(F.broadcast(same), partition_col, "left_anti").select(*df.columns)


def write_week_partitioned(
    df: DataFrame, path: str, partition_col: str = "week_num", cluster_by: tuple[str, ...] = ()
) -> None:
    """Replace the ``partition_col`` partitions present in ``df``, leaving the others.

    Rows are range-partitioned on the partition column (then ``cluster_by``)
    first, so each task writes a contiguous, sorted slice: a handful of files
    per week instead of one per task and week, and sorted row groups that let
    readers skip data by store or SKU.
    """
    keys = (partition_col, *cluster_by)
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_week_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """CSV with a header row; ``order_by`` gives the row order across the part files."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)
