"""Uplift reports on the elasticity proxy, and the recommendation outputs.

The proxy is the uplift source whose numbers are fully reproducible; every
report below accepts any uplift table of the same columns (see
``forest_jobs`` for the forest-based estimate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import insights, uplift
from ..session import fresh_path
from ..sources.sinks import append_table, export_csv, write_table
from .context import SalesData


def proxy_table(d: SalesData) -> DataFrame:
    return uplift.uplift_proxy(d.enriched, d.product_dim)


def uplift_route(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return uplift.uplift_route(d.enriched, uplift.scope_grid(d.stores, d.product_dim))


def uplift_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return proxy_table(SalesData(spark, data_dir))


def bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of recent row margins per scope and SKU (a reproducible stand-in
    for row uplifts, which come from the forest)."""
    return uplift.bootstrap_interval(uplift.recent_scope_rows(SalesData(spark, data_dir).enriched))


def uplift_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.uplift_matrix(proxy_table(SalesData(spark, data_dir)))


def capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.capture_curve(proxy_table(SalesData(spark, data_dir)))


def top_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return uplift.top_capture(proxy_table(SalesData(spark, data_dir)))


def uplift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.uplift_by_segment(proxy_table(SalesData(spark, data_dir)))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = proxy_table(SalesData(spark, data_dir))
    return insights.key_findings(table, insights.uplift_by_segment(table))


def append_run_history(uplift_table: DataFrame, history_path: str, run_ts: dt.datetime) -> None:
    """Append one record per scope of this run; earlier runs are never rewritten."""
    append_table(insights.run_summary(uplift_table, F.lit(run_ts)), history_path)


def read_run_history(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).orderBy("ts", "region", "category")


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the proxy uplift into a new history table, read back in time order."""
    started = dt.datetime.now(dt.timezone.utc)
    path = fresh_path(spark, "run_history")
    append_run_history(proxy_table(SalesData(spark, data_dir)), path, started)
    return read_run_history(spark, path)


def rank_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rank_recommendations(proxy_table(SalesData(spark, data_dir)))


def recommendations_export(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Rank every SKU of every scope and write the full list as CSV, ordered by scope and rank."""
    ranked = insights.rank_recommendations(proxy_table(SalesData(spark, data_dir)))
    table = fresh_path(spark, "recommendations")
    write_table(ranked, table)
    back = spark.read.parquet(table)
    export_csv(back, export_dir or table + "_csv", ["region", "category", "rank"])
    return back
