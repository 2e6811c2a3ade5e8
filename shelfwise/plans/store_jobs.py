"""Store execution jobs: stock cover, basket penetration and promotion compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import store_execution
from ..session import fresh_path
from ..sources.sinks import write_table
from ..sources.tables import read_table, table_path
from .context import SalesData


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_execution.stock_cover(SalesData(spark, data_dir).clean)


def basket_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    store_weeks = read_table(spark, table_path(data_dir, "store_weeks"), "store_weeks")
    return store_execution.basket_penetration(SalesData(spark, data_dir).clean, store_weeks)


def promo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missed promotions as a table and report compliance per store."""
    marked = store_execution.with_region_promotion(SalesData(spark, data_dir).enriched)
    write_table(store_execution.missed_promotions(marked), fresh_path(spark, "missed_promotions"))
    return store_execution.promo_compliance(marked)
