"""Exploration reports and the exploration job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scopes import with_region_scope
from ..operators import explore
from ..session import fresh_path
from ..sources.sinks import write_table
from .context import SalesData


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return explore.kpi_summary(d.clean, d.product_dim, d.stores)


def kpi_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.kpi_summary_approx(SalesData(spark, data_dir).enriched)


def promo_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.promo_intensity(SalesData(spark, data_dir).enriched)


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return explore.demand_profile(d.clean, d.stores)


def demand_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return explore.demand_stability(explore.demand_profile(d.clean, d.stores), d.product_dim)


def margin_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.margin_hierarchy(SalesData(spark, data_dir).enriched)


def sku_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.sku_gross_margin(SalesData(spark, data_dir).enriched)


def gross_margin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.gross_margin_histogram(explore.sku_gross_margin(SalesData(spark, data_dir).enriched))


def eda_scope_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job: every view for every region scope and category, written once.

    Enriched sales are checkpointed first so the four views read one
    materialised table.  Each view is written to its own table; the returned
    frame indexes them: one row per view, region scope and category with the
    number of result rows and a headline value.
    """
    d = SalesData(spark, data_dir).materialise()
    intensity = explore.promo_intensity(d.enriched)
    stability = explore.demand_stability(explore.demand_profile(d.clean, d.stores), d.product_dim)
    hierarchy = explore.margin_hierarchy(d.enriched)
    histogram = explore.gross_margin_histogram(explore.sku_gross_margin(d.enriched))
    views = {
        "promo_intensity": intensity,
        "demand_stability": stability,
        "margin_hierarchy": hierarchy,
        "gross_margin_histogram": histogram,
    }
    paths = {name: fresh_path(spark, name) for name in views}
    for name, df in views.items():
        write_table(df, paths[name])
    back = {name: spark.read.parquet(p) for name, p in paths.items()}
    parts = [
        back["promo_intensity"].groupBy("region", "category").agg(
            F.count(F.lit(1)).alias("rows"), F.max("recent_mean_pct").alias("headline")
        ),
        with_region_scope(back["demand_stability"])
        .groupBy("region", "category")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("cv").alias("headline")),
        back["margin_hierarchy"].groupBy("region", "category").agg(
            F.count(F.lit(1)).alias("rows"), F.max(F.when(F.col("level") == 0, F.col("margin"))).alias("headline")
        ),
        back["gross_margin_histogram"].groupBy("region", "category").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("skus").cast("double").alias("headline")
        ),
    ]
    names = list(views)
    out = None
    for name, part in zip(names, parts):
        part = part.select(F.lit(name).alias("view"), "region", "category", F.col("rows").cast("bigint"), F.col("headline").cast("double"))
        out = part if out is None else out.unionByName(part)
    return out
