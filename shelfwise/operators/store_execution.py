"""How stores carry out the plan: stock cover, basket penetration and promotion compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.weeks import week_num_from
from .enrich import SALES_CTES_SQL, last_week

#: Weeks, the last one included, whose mean sales the stock has to cover.
COVER_WEEKS = 8


def stock_cover(clean: DataFrame) -> DataFrame:
    """Weeks that the latest known stock of each store and SKU lasts at its recent mean sales.

    Negative book stock covers 0 weeks and is flagged.  Cover is NULL without
    known stock or recent sales.
    """
    counted_week = F.when(F.col("stock_on_hand").isNotNull(), F.col("week_num"))
    recent = F.col("week_num") > last_week(clean) - COVER_WEEKS
    stock, mean = F.col("stock_on_hand"), F.col("mean_units")
    return (
        clean.groupBy("store_id", "sku_id")
        .agg(
            F.max_by("stock_on_hand", counted_week).alias("stock_on_hand"),
            F.max(counted_week).alias("stock_week"),
            F.avg(F.when(recent, F.col("qty"))).alias("mean_units"),
        )
        .withColumn("weeks_cover", F.when(stock.isNotNull() & (mean != 0), F.greatest(stock, F.lit(0)) / mean))
        .withColumn("negative_stock", F.coalesce(stock < 0, F.lit(False)))
    )


def basket_penetration(clean: DataFrame, store_weeks: DataFrame) -> DataFrame:
    """Share of each store's weekly baskets that contain the SKU, for every clean sales row.

    The latest known total of a store and week counts, the greater one on ties;
    rows without a total above 0 have no share.
    """
    newest = Window.partitionBy("store_id", "week_num").orderBy(F.desc("loaded_at"), F.desc("baskets_total"))
    totals = (
        store_weeks.filter(F.col("baskets_total").isNotNull())
        .select("store_id", week_num_from(F.col("week_id"), F.col("date")).alias("week_num"), "baskets_total", "loaded_at")
        .withColumn("place", F.row_number().over(newest))
        .filter("place = 1")
        .select("store_id", "week_num", "baskets_total")
    )
    share = F.when(F.col("baskets_total") > 0, F.col("baskets") / F.col("baskets_total"))
    return clean.join(totals, ["store_id", "week_num"], "left").select(
        "store_id", "sku_id", "week_num", "qty", "baskets", "baskets_total", share.alias("penetration")
    )


def with_region_promotion(enriched: DataFrame) -> DataFrame:
    """Add ``on_promo``: whether more than half of the region's stores promote the SKU in that week."""
    peers = Window.partitionBy("region", "sku_id", "week_num")
    promoting = F.sum("promo_flag").over(peers) * 2 > F.count(F.lit(1)).over(peers)
    return enriched.select("store_id", "region", "sku_id", "week_num", "promo_flag", promoting.alias("on_promo"))


def missed_promotions(marked: DataFrame) -> DataFrame:
    """The store-SKU-weeks in which a store left out a promotion of its region."""
    return marked.filter("on_promo AND promo_flag = 0").select("store_id", "region", "sku_id", "week_num")


def promo_compliance(marked: DataFrame) -> DataFrame:
    """Promotions of its region that each store ran and missed, and those it ran alone."""
    ran = F.col("promo_flag") == 1
    return (
        marked.groupBy("store_id", "region")
        .agg(
            F.count_if("on_promo").alias("planned"),
            F.count_if(F.col("on_promo") & ran).alias("ran"),
            F.count_if(F.col("on_promo") & ~ran).alias("missed"),
            F.count_if(~F.col("on_promo") & ran).alias("off_plan"),
        )
        .withColumn("compliance_pct", F.when(F.col("planned") > 0, 100.0 * F.col("ran") / F.col("planned")))
    )


STOCK_COVER_SQL = "WITH" + SALES_CTES_SQL + """,
pairs AS (
  SELECT store_id, sku_id,
    arg_max(stock_on_hand, week_num) FILTER (WHERE stock_on_hand IS NOT NULL) AS stock_on_hand,
    max(week_num) FILTER (WHERE stock_on_hand IS NOT NULL) AS stock_week,
    avg(qty) FILTER (WHERE week_num >= (SELECT max(week_num) FROM clean) - 7) AS mean_units
  FROM clean GROUP BY ALL
)
SELECT *, greatest(stock_on_hand, 0) / nullif(mean_units, 0) + 0 * stock_on_hand AS weeks_cover,
  coalesce(stock_on_hand < 0, false) AS negative_stock
FROM pairs
"""

BASKET_PENETRATION_SQL = "WITH" + SALES_CTES_SQL + """,
totals AS (
  SELECT store_id, baskets_total, loaded_at, CAST(COALESCE(
      CASE WHEN regexp_full_match(trim(week_id), '[Ww][0-9]+') THEN TRY_CAST(substr(trim(week_id), 2) AS INTEGER) END,
      1 + CAST(floor(date_diff('day', DATE '2024-01-01', date) / 7) AS INTEGER)) AS INTEGER) AS week_num
  FROM store_weeks WHERE baskets_total IS NOT NULL
),
newest AS (
  SELECT * FROM totals QUALIFY row_number() OVER (
    PARTITION BY store_id, week_num ORDER BY loaded_at DESC NULLS LAST, baskets_total DESC) = 1
)
SELECT c.store_id, c.sku_id, c.week_num, c.qty, c.baskets, n.baskets_total,
  CASE WHEN n.baskets_total > 0 THEN c.baskets / n.baskets_total END AS penetration
FROM clean c LEFT JOIN newest n ON c.store_id = n.store_id AND c.week_num = n.week_num
"""

PROMO_COMPLIANCE_SQL = "WITH" + SALES_CTES_SQL + """,
marked AS (
  SELECT store_id, region, promo_flag = 1 AS ran,
    avg(promo_flag) OVER (PARTITION BY region, sku_id, week_num) > 0.5 AS on_promo
  FROM enriched
)
SELECT store_id, region, count(*) FILTER (WHERE on_promo) AS planned,
  count(*) FILTER (WHERE on_promo AND ran) AS ran,
  count(*) FILTER (WHERE on_promo AND NOT ran) AS missed,
  count(*) FILTER (WHERE ran AND NOT on_promo) AS off_plan,
  100.0 * count(*) FILTER (WHERE on_promo AND ran) / nullif(count(*) FILTER (WHERE on_promo), 0) AS compliance_pct
FROM marked GROUP BY store_id, region
"""
