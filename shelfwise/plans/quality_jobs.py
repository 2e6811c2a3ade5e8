"""Data-quality reports and the QA scan job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..session import fresh_path
from ..sources.sinks import export_csv, write_table
from .context import SalesData


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unflagged_markdowns(SalesData(spark, data_dir).enriched)


def unflagged_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(spark, data_dir).select(
        "store_id", "sku_id", "week_num", "category", "price", "prev_price", "promo_flag", "flag"
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_flags(spark, data_dir))


def markdowns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.markdowns_by_category(_flags(spark, data_dir))


def qa_scan(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Scan the feed and export the per-category findings as CSV (header, no index)."""
    findings = quality.qa_findings(_flags(spark, data_dir))
    table = fresh_path(spark, "qa_findings")
    write_table(findings, table)
    back = spark.read.parquet(table)
    export_csv(back, export_dir or table + "_csv", ["category"])
    return back
