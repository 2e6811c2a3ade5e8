"""Enrichment of clean sales and the weekly calendar around it.

``enrich_sales`` joins the two dimensions once; every later report reads its
output.  The stores dimension is small and broadcast (after a size check at
load); the product dimension is joined as the planner sees fit, which is a
broadcast while it is small and a shuffle join once it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ALL_REGIONS
from ..functions.scopes import with_region_scope
from ..functions.weeks import week_id_from

ENRICHED_COLUMNS = (
    "store_id",
    "sku_id",
    "week_num",
    "week_id",
    "date",
    "region",
    "format",
    "category",
    "subcategory",
    "brand",
    "brand_key",
    "price_tier",
    "base_price",
    "cogs",
    "price",
    "promo_flag",
    "promo_mechanic",
    "qty",
    "pull_forward_next",
    "revenue",
    "margin",
    "margin_raw",
    "gm_pct",
)


def enrich_sales(clean: DataFrame, product_dim: DataFrame, stores: DataFrame) -> DataFrame:
    """Clean sales with product and store attributes, revenue, margins and GM share.

    ``margin`` is floored at zero per unit, ``margin_raw`` is not; both are NULL
    when the unit cost is unknown.  ``gm_pct`` is 0 on rows without revenue.
    """
    products = product_dim.select(
        "sku_id", "category", "subcategory", "brand", "brand_key", "price_tier", "base_price", "cogs"
    )
    store_attrs = stores.select("store_id", "region", "format")
    price, qty, cogs = F.col("price"), F.col("qty"), F.col("cogs")
    revenue = price * qty
    margin = F.when(cogs.isNotNull(), F.greatest(price - cogs, F.lit(0.0)) * qty)
    enriched = (
        clean.join(products, "sku_id", "left")
        .join(store_attrs, "store_id", "left")
        .withColumn("revenue", revenue)
        .withColumn("margin", margin)
        .withColumn("margin_raw", F.when(cogs.isNotNull(), (price - cogs) * qty))
    )
    gm_pct = F.when(F.col("revenue") > 0, F.col("margin") / F.col("revenue")).when(
        F.col("revenue") == 0, F.lit(0.0)
    )
    return enriched.withColumn("gm_pct", gm_pct).select(*ENRICHED_COLUMNS)


def last_week(clean: DataFrame):
    """Scalar subquery: the greatest week number of the clean table."""
    return clean.select(F.max("week_num")).scalar()


def week_features(clean: DataFrame) -> DataFrame:
    """Month, the table's last week and the next week's number and id of every row.

    Rows of the last week point to themselves.
    """
    lw = last_week(clean)
    next_num = F.least(F.col("week_num") + 1, lw).cast("int")
    return clean.select(
        "store_id",
        "sku_id",
        "week_num",
        F.month("date").alias("month"),
        lw.cast("int").alias("last_week"),
        next_num.alias("next_week_num"),
        week_id_from(next_num).alias("next_week_id"),
    )


def region_scope_labels(stores: DataFrame):
    """Scalar subquery: every region of the stores table plus the All Regions label."""
    regions = stores.select(F.array_sort(F.collect_set("region"))).scalar()
    return F.array_union(regions, F.array(F.lit(ALL_REGIONS)))


def scope_category_week_grid(stores: DataFrame, product_dim: DataFrame, clean: DataFrame) -> DataFrame:
    """Every region scope x product category x week 1..last week.

    Built from dimension values with two explodes, so its size is bounded by
    the number of regions, categories and weeks, not by the sales volume.
    """
    return (
        product_dim.select("category")
        .distinct()
        .withColumn("region", F.explode(region_scope_labels(stores)))
        .withColumn("week_num", F.explode(F.sequence(F.lit(1), last_week(clean).cast("int"))))
    )


def weekly_series(enriched: DataFrame, grid: DataFrame) -> DataFrame:
    """Weekly revenue, margin and units per region scope and category, zero-filled.

    ``grid`` lists the (region, category, week_num) cells to report, e.g.
    ``scope_category_week_grid``.  NULL margins count as 0.
    """
    sums = (
        with_region_scope(enriched)
        .groupBy("region", "category", "week_num")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.coalesce("margin", F.lit(0.0))).alias("margin"),
            F.sum("qty").cast("double").alias("qty"),
        )
    )
    wide = grid.join(sums, ["region", "category", "week_num"], "left")
    long = wide.select(
        "region",
        "category",
        "week_num",
        F.explode(
            F.array(
                F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")),
                F.struct(F.lit("margin").alias("metric"), F.col("margin").alias("value")),
                F.struct(F.lit("qty").alias("metric"), F.col("qty").alias("value")),
            )
        ).alias("m"),
    )
    return long.select(
        "region",
        "category",
        F.col("m.metric").alias("metric"),
        F.col("week_num").cast("int").alias("week_num"),
        F.coalesce(F.col("m.value"), F.lit(0.0)).alias("value"),
    )


# Reference SQL (DuckDB) of clean and enriched sales, as common table
# expressions that the report SQL builds on.  ``scoped`` repeats every
# enriched row under the All Regions label.
SALES_CTES_SQL = r"""
lines AS (
  SELECT e.*,
    CAST(COALESCE(
      CASE WHEN regexp_full_match(trim(e.week_id), '[Ww][0-9]+')
           THEN TRY_CAST(substr(trim(e.week_id), 2) AS INTEGER) END,
      1 + CAST(floor(date_diff('day', DATE '2024-01-01', e.date) / 7) AS INTEGER)) AS INTEGER) AS week_num,
    upper(trim(e.promo_mechanic)) AS mechanic
  FROM epos e
),
checked AS (
  SELECT l.*,
    CASE
      WHEN s.store_id IS NULL THEN 'unknown_store'
      WHEN p.sku_id IS NULL THEN 'unknown_sku'
      WHEN l.price IS NULL OR l.price <= 0 THEN 'bad_price'
      WHEN l.qty IS NULL OR l.qty < 0 THEN 'bad_qty'
      WHEN l.mechanic IS NULL OR l.mechanic NOT IN ('NONE', 'PCT10', 'PCT15', 'PCT20', 'BOGO') THEN 'bad_mechanic'
      WHEN l.promo_flag IS NULL OR l.promo_flag <> (CASE WHEN l.mechanic <> 'NONE' THEN 1 ELSE 0 END) THEN 'flag_mismatch'
    END AS reason
  FROM lines l
  LEFT JOIN (SELECT DISTINCT store_id FROM stores) s ON l.store_id = s.store_id
  LEFT JOIN (SELECT DISTINCT sku_id FROM products) p ON l.sku_id = p.sku_id
),
clean AS (
  SELECT store_id, sku_id, week_num, printf('W%03d', week_num) AS week_id, date, price, promo_flag,
         mechanic AS promo_mechanic, qty, pull_forward_next, baskets, stock_on_hand, loaded_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store_id, sku_id, week_num
      ORDER BY loaded_at DESC, qty DESC, price DESC, promo_flag DESC, mechanic DESC,
               pull_forward_next DESC, baskets DESC, stock_on_hand DESC NULLS LAST, date DESC, week_id DESC) AS rn
    FROM checked WHERE reason IS NULL) t
  WHERE rn = 1
),
product_dim AS (
  SELECT sku_id, ean, trim(category) AS category, trim(subcategory) AS subcategory,
    regexp_replace(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS brand,
    lower(regexp_replace(regexp_replace(brand, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS brand_key,
    trim(price_tier) AS price_tier, base_price, cogs,
    CASE WHEN cogs IS NULL THEN 'missing' WHEN cogs > base_price THEN 'above_price' ELSE 'ok' END AS cogs_status,
    launch_date
  FROM products
),
enriched AS (
  SELECT c.store_id, c.sku_id, c.week_num, c.week_id, c.date, s.region, s.format, p.category, p.subcategory,
    p.brand, p.brand_key, p.price_tier, p.base_price, p.cogs, c.price, c.promo_flag, c.promo_mechanic, c.qty,
    c.pull_forward_next,
    c.price * c.qty AS revenue,
    CASE WHEN p.cogs IS NOT NULL THEN greatest(c.price - p.cogs, 0) * c.qty END AS margin,
    CASE WHEN p.cogs IS NOT NULL THEN (c.price - p.cogs) * c.qty END AS margin_raw,
    CASE WHEN c.price * c.qty > 0 THEN (CASE WHEN p.cogs IS NOT NULL THEN greatest(c.price - p.cogs, 0) * c.qty END) / (c.price * c.qty)
         WHEN c.price * c.qty = 0 THEN 0.0 END AS gm_pct
  FROM clean c
  LEFT JOIN product_dim p ON c.sku_id = p.sku_id
  LEFT JOIN stores s ON c.store_id = s.store_id
),
scoped AS (
  SELECT * FROM enriched
  UNION ALL
  SELECT * REPLACE ('All Regions' AS region) FROM enriched
),
last_week AS (SELECT max(week_num) AS lw FROM clean),
region_scopes AS (
  SELECT DISTINCT region FROM stores UNION SELECT 'All Regions'
)
"""

EPOS_INGEST_SQL = "WITH" + SALES_CTES_SQL + "SELECT * FROM clean"

EPOS_QUARANTINE_SQL = "WITH" + SALES_CTES_SQL + """
SELECT DISTINCT store_id, sku_id, week_id, loaded_at, week_num, date, price, promo_flag, promo_mechanic, qty, reason
FROM checked WHERE reason IS NOT NULL
"""

PRODUCT_MASTER_SQL = "WITH" + SALES_CTES_SQL + "SELECT * FROM product_dim"

SALES_ENRICHMENT_SQL = "WITH" + SALES_CTES_SQL + "SELECT * FROM enriched"

WEEK_FEATURES_SQL = "WITH" + SALES_CTES_SQL + """
SELECT store_id, sku_id, week_num, CAST(month(date) AS INTEGER) AS month, CAST(lw AS INTEGER) AS last_week,
  CAST(least(week_num + 1, lw) AS INTEGER) AS next_week_num, printf('W%03d', least(week_num + 1, lw)) AS next_week_id
FROM clean, last_week
"""

WEEKLY_SERIES_CTE_SQL = """,
grid AS (
  SELECT r.region, c.category, CAST(w.week_num AS INTEGER) AS week_num
  FROM region_scopes r, (SELECT DISTINCT category FROM product_dim) c, last_week,
       range(1, last_week.lw + 1) w(week_num)
),
sums AS (
  SELECT region, category, week_num, sum(revenue) AS revenue, sum(coalesce(margin, 0)) AS margin,
         CAST(sum(qty) AS DOUBLE) AS qty
  FROM scoped GROUP BY ALL
),
wide AS (SELECT g.*, s.revenue, s.margin, s.qty FROM grid g LEFT JOIN sums s USING (region, category, week_num)),
series AS (
  SELECT region, category, 'revenue' AS metric, week_num, coalesce(revenue, 0.0) AS value FROM wide
  UNION ALL SELECT region, category, 'margin', week_num, coalesce(margin, 0.0) FROM wide
  UNION ALL SELECT region, category, 'qty', week_num, coalesce(qty, 0.0) FROM wide
)
"""

WEEKLY_SERIES_SQL = "WITH" + SALES_CTES_SQL + WEEKLY_SERIES_CTE_SQL + "SELECT * FROM series"
