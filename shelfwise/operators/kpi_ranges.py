"""Headline figures for any range of weeks, from a small stored weekly summary.

Sums of sales add up over weeks, but stores and products that sold in several
weeks must count once.  Each week therefore keeps a HyperLogLog sketch of its
stores, products and selling pairs; sketches merge, so a range is answered
without reading a sales row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scopes import with_region_scope

#: Logarithm of a sketch's registers: 0.3% standard error, exact for small counts.
SKETCH_SIZE = 17
COUNTS = ("stores", "skus", "pairs")


def weekly_summary(enriched: DataFrame) -> DataFrame:
    """One row per region scope and week: sketches of stores, skus and pairs, and the sums behind the other figures."""
    rows = with_region_scope(enriched.select("region", "week_num", "store_id", "sku_id", "qty", "revenue", "promo_flag"))
    pair = F.when(F.col("qty") > 0, F.concat_ws("\t", "store_id", "sku_id"))
    return rows.groupBy("region", "week_num").agg(
        F.hll_sketch_agg("store_id", SKETCH_SIZE).alias("stores"),
        F.hll_sketch_agg("sku_id", SKETCH_SIZE).alias("skus"),
        F.hll_sketch_agg(pair, SKETCH_SIZE).alias("pairs"),
        F.sum("qty").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("promo_flag").alias("promoted"),
        F.count(F.lit(1)).alias("rows"),
    )


def kpi_by_range(summary: DataFrame) -> DataFrame:
    """Figures of every range between two weeks of ``summary``, per region scope.

    Every first week runs through the later weeks once and merges one more
    summary row at each.
    """
    firsts = summary.select("region", F.col("week_num").alias("first_week"))
    ranges = summary.join(firsts, "region").filter("week_num >= first_week")
    so_far = Window.partitionBy("region", "first_week").orderBy("week_num").rowsBetween(Window.unboundedPreceding, 0)
    units, revenue, promoted, rows = (F.sum(c).over(so_far) for c in ("units", "revenue", "promoted", "rows"))
    return ranges.select(
        "region",
        F.col("first_week").cast("int").alias("first_week"),
        F.col("week_num").cast("int").alias("last_week"),
        *[F.hll_sketch_estimate(F.hll_union_agg(c).over(so_far)).alias(c) for c in COUNTS],
        units.alias("units"),
        revenue.alias("revenue"),
        (100 * promoted / rows).alias("promo_rate"),
    )
