"""Jobs that look back: what promotions earned, how they spill over, and figures for any range of weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpi_ranges, outcomes
from ..session import fresh_path
from ..sources.sinks import write_table
from .context import SalesData


def promo_outcomes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return what every past promotion earned, against the same stores' level before it."""
    target = path or fresh_path(spark, "promo_outcomes")
    write_table(outcomes.promo_outcomes(SalesData(spark, data_dir).enriched), target)
    return spark.read.parquet(target)


def category_promo_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether promoting a category pays: the mean net gain of its promotions with an interval."""
    return outcomes.category_promo_interval(promo_outcomes(spark, data_dir))


def spillover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured effect of promoting each category on unpromoted sales of every category."""
    return outcomes.spillover_rates(SalesData(spark, data_dir).enriched)


def kpi_by_range(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one summary per region scope and week, and answer every range of weeks from the summaries."""
    target = path or fresh_path(spark, "weekly_summary")
    write_table(kpi_ranges.weekly_summary(SalesData(spark, data_dir).enriched), target)
    return kpi_ranges.kpi_by_range(spark.read.parquet(target))
