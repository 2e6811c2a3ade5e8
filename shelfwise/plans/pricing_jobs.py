"""Elasticity, baselines and the discount tuner job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pricing
from ..session import fresh_path
from ..sources.sinks import write_table
from .context import SalesData


def _curve_inputs(d: SalesData) -> DataFrame:
    return pricing.discount_curve_inputs(
        pricing.price_elasticity(d.enriched), pricing.baseline_units_recent(d.enriched), d.product_dim
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_elasticity(SalesData(spark, data_dir).enriched)


def baseline_units_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.baseline_units_recent(SalesData(spark, data_dir).enriched)


def baseline_units_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.baseline_units_all(SalesData(spark, data_dir).clean)


def discount_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    curve = pricing.discount_curve(_curve_inputs(SalesData(spark, data_dir)))
    return curve.select("region", "sku_id", "mechanic", "discount", "price", "units", "margin")


def best_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.best_discount(pricing.discount_curve(_curve_inputs(SalesData(spark, data_dir))))


def elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return pricing.elasticity_by_category(pricing.price_elasticity(d.enriched), d.product_dim)


def discount_tuner(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw feed to the written discount recommendation table, all SKUs and scopes."""
    d = SalesData(spark, data_dir)
    inputs = _curve_inputs(d)
    table = pricing.discount_tuner_table(inputs, pricing.best_discount(pricing.discount_curve(inputs)))
    path = fresh_path(spark, "discount_recommendations")
    write_table(table, path)
    return spark.read.parquet(path)
