"""Descriptive analytics of enriched sales: KPIs, promotion intensity, demand
stability and margin structure, answered for every region scope at once.

All reports here are aggregates with map-side combining; the few windows run
over already aggregated weekly rows (bounded by the number of weeks), never
over raw sales rows.  Histogram bounds come from an aggregate joined back, so
no category is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scopes import with_region_scope
from .enrich import SALES_CTES_SQL, last_week


def kpi_summary(clean: DataFrame, product_dim: DataFrame, stores: DataFrame) -> DataFrame:
    """One row: stores, categories, SKUs, clean sales rows and the promotion rate (%)."""
    sales = clean.agg(
        F.count(F.lit(1)).alias("sales_rows"), (F.avg("promo_flag") * 100).alias("promo_rate")
    )
    return sales.select(
        stores.select(F.count(F.lit(1))).scalar().alias("stores"),
        product_dim.select(F.count_distinct("category")).scalar().alias("categories"),
        product_dim.select(F.count(F.lit(1))).scalar().alias("skus"),
        F.col("sales_rows").cast("bigint").alias("sales_rows"),
        F.col("promo_rate").cast("double").alias("promo_rate"),
    )


def kpi_summary_approx(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region scope: approximate distinct stores, SKUs and selling store-SKU pairs.

    HyperLogLog++ sketches merge map-side, so the cost is one pass and a tiny
    shuffle however many rows there are.  ``rsd`` is the relative standard
    deviation of each count (0.01 keeps 2% error at two sigma).  The promotion
    rate is exact.
    """
    pair = F.when(F.col("qty") > 0, F.struct("store_id", "sku_id"))
    return (
        with_region_scope(enriched)
        .groupBy("region")
        .agg(
            F.approx_count_distinct("store_id", rsd).alias("stores"),
            F.approx_count_distinct("sku_id", rsd).alias("skus"),
            F.approx_count_distinct(pair, rsd).alias("pairs"),
            (F.avg("promo_flag") * 100).alias("promo_rate"),
        )
        .select(
            "region",
            F.col("stores").cast("bigint").alias("stores"),
            F.col("skus").cast("bigint").alias("skus"),
            F.col("pairs").cast("bigint").alias("pairs"),
            "promo_rate",
        )
    )


def promo_intensity(enriched: DataFrame, recent_weeks: int = 8) -> DataFrame:
    """Weekly promotion share (%) per region scope and category, weeks without rows at 0,
    with the unweighted mean of the last ``recent_weeks`` weekly values."""
    weekly = (
        with_region_scope(enriched)
        .groupBy("region", "category", "week_num")
        .agg((F.avg("promo_flag") * 100).alias("promo_pct"))
    )
    lw = last_week(enriched).cast("int")
    spine = (
        weekly.select("region", "category")
        .distinct()
        .withColumn("week_num", F.explode(F.sequence(F.lit(1), lw)))
    )
    filled = spine.join(weekly, ["region", "category", "week_num"], "left").withColumn(
        "promo_pct", F.coalesce("promo_pct", F.lit(0.0))
    )
    recent = F.when(F.col("week_num") >= lw - (recent_weeks - 1), F.col("promo_pct"))
    w = Window.partitionBy("region", "category")
    return filled.select(
        "region",
        "category",
        F.col("week_num").cast("int").alias("week_num"),
        "promo_pct",
        F.avg(recent).over(w).alias("recent_mean_pct"),
    )


def demand_profile(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and SKU: rows, selling weeks, mean and sample std of qty, CV and ADI.

    CV is std/mean, 0 when undefined, clipped to [0, 5].  ADI is the mean gap
    between selling weeks, (last - first) / (nonzero - 1), or the row count when
    fewer than two weeks sold.  Missing weeks are not filled.
    """
    selling_week = F.when(F.col("qty") > 0, F.col("week_num"))
    prof = clean.groupBy("store_id", "sku_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(F.col("qty") > 0).alias("nonzero"),
        F.avg("qty").alias("mean_qty"),
        F.stddev_samp("qty").alias("std_qty"),
        F.min(selling_week).alias("_first"),
        F.max(selling_week).alias("_last"),
    )
    cv = F.when(
        (F.col("mean_qty") == 0) | F.col("std_qty").isNull(), F.lit(0.0)
    ).otherwise(F.least(F.greatest(F.col("std_qty") / F.col("mean_qty"), F.lit(0.0)), F.lit(5.0)))
    adi = F.when(F.col("nonzero") < 2, F.col("weeks").cast("double")).otherwise(
        (F.col("_last") - F.col("_first")) / (F.col("nonzero") - 1)
    )
    return prof.join(stores.select("store_id", "region"), "store_id", "left").select(
        "region",
        "store_id",
        "sku_id",
        F.col("weeks").cast("bigint").alias("weeks"),
        F.col("nonzero").cast("bigint").alias("nonzero"),
        "mean_qty",
        "std_qty",
        cv.alias("cv"),
        adi.cast("double").alias("adi"),
    )


def demand_stability(profile: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Demand profile with the SKU's category, brand and price tier attached."""
    attrs = product_dim.select("sku_id", "category", "brand", "price_tier")
    return profile.join(attrs, "sku_id", "left").select(
        "region", "store_id", "sku_id", "category", "brand", "price_tier", "cv", "adi"
    )


def margin_hierarchy(enriched: DataFrame) -> DataFrame:
    """Margin rolled up subcategory > brand > price tier per region scope and category.

    Level 3 carries all three keys, level 0 is the category total.  One
    grouping-sets aggregate computes every level in the same pass.
    """
    scoped = with_region_scope(enriched)
    keys = ["region", "category", "subcategory", "brand", "price_tier"]
    sets = [keys, keys[:4], keys[:3], keys[:2]]
    agg = scoped.groupingSets(sets, *keys).agg(
        F.coalesce(F.sum("margin"), F.lit(0.0)).alias("margin"),
        (3 - F.grouping("subcategory") - F.grouping("brand") - F.grouping("price_tier")).alias("level"),
    )
    return agg.select(
        "region",
        "category",
        F.col("level").cast("int").alias("level"),
        "subcategory",
        "brand",
        "price_tier",
        "margin",
    )


def sku_gross_margin(enriched: DataFrame) -> DataFrame:
    """Per region scope and SKU, the unweighted mean of row GM share (NULLs ignored)."""
    return (
        with_region_scope(enriched)
        .groupBy("region", "sku_id", "category")
        .agg(F.avg("gm_pct").alias("gm"))
        .select("region", "sku_id", "category", "gm")
    )


def gross_margin_histogram(sku_gm: DataFrame, bins: int = 30) -> DataFrame:
    """SKU counts per equal-width GM bin between the scope-category min and max.

    The maximum falls in the last bin; when min equals max every SKU is in bin 1.
    """
    rows = sku_gm.filter(F.col("gm").isNotNull())
    bounds = rows.groupBy("region", "category").agg(F.min("gm").alias("lo"), F.max("gm").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.when(width > 0, F.floor((F.col("gm") - F.col("lo")) / width) + 1).otherwise(F.lit(1))
    binned = rows.join(bounds, ["region", "category"]).withColumn(
        "bin", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).cast("int")
    )
    return (
        binned.groupBy("region", "category", "bin")
        .agg(F.count(F.lit(1)).alias("skus"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
        .select(
            "region",
            "category",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_low"),
            (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_high"),
            F.col("skus").cast("bigint").alias("skus"),
        )
    )


# Reference SQL (DuckDB) of the exploration reports; see ``enrich.SALES_CTES_SQL``.
KPI_SUMMARY_SQL = "WITH" + SALES_CTES_SQL + """
SELECT (SELECT count(*) FROM stores) AS stores,
       (SELECT count(DISTINCT category) FROM product_dim) AS categories,
       (SELECT count(*) FROM product_dim) AS skus,
       count(*) AS sales_rows,
       100 * avg(promo_flag) AS promo_rate
FROM clean
"""

PROMO_INTENSITY_SQL = "WITH" + SALES_CTES_SQL + """,
weekly AS (SELECT region, category, week_num, 100 * avg(promo_flag) AS promo_pct FROM scoped GROUP BY ALL),
spine AS (
  SELECT DISTINCT w.region, w.category, CAST(r.week_num AS INTEGER) AS week_num
  FROM weekly w, last_week, range(1, last_week.lw + 1) r(week_num)
),
filled AS (
  SELECT s.region, s.category, s.week_num, coalesce(w.promo_pct, 0.0) AS promo_pct
  FROM spine s LEFT JOIN weekly w USING (region, category, week_num)
)
SELECT region, category, week_num, promo_pct,
  avg(CASE WHEN week_num >= lw - 7 THEN promo_pct END) OVER (PARTITION BY region, category) AS recent_mean_pct
FROM filled, last_week
"""

DEMAND_PROFILE_SQL = "WITH" + SALES_CTES_SQL + """,
prof AS (
  SELECT store_id, sku_id, count(*) AS weeks, count(*) FILTER (WHERE qty > 0) AS nonzero,
    avg(qty) AS mean_qty, stddev_samp(qty) AS std_qty,
    min(CASE WHEN qty > 0 THEN week_num END) AS first_w, max(CASE WHEN qty > 0 THEN week_num END) AS last_w
  FROM clean GROUP BY ALL
)
SELECT s.region, p.store_id, p.sku_id, p.weeks, p.nonzero, p.mean_qty, p.std_qty,
  CASE WHEN p.mean_qty = 0 OR p.std_qty IS NULL THEN 0.0 ELSE least(greatest(p.std_qty / p.mean_qty, 0), 5) END AS cv,
  CASE WHEN p.nonzero < 2 THEN CAST(p.weeks AS DOUBLE) ELSE (p.last_w - p.first_w) / (p.nonzero - 1) END AS adi
FROM prof p LEFT JOIN stores s USING (store_id)
"""

DEMAND_STABILITY_SQL = DEMAND_PROFILE_SQL.replace(
    "SELECT s.region, p.store_id, p.sku_id, p.weeks",
    "SELECT s.region, p.store_id, p.sku_id, d.category, d.brand, d.price_tier, p.weeks",
).replace("FROM prof p LEFT JOIN stores s USING (store_id)", "FROM prof p LEFT JOIN stores s USING (store_id) LEFT JOIN product_dim d USING (sku_id)")

MARGIN_HIERARCHY_SQL = "WITH" + SALES_CTES_SQL + """
SELECT region, category, CAST(3 - grouping(subcategory) - grouping(brand) - grouping(price_tier) AS INTEGER) AS level,
  subcategory, brand, price_tier, coalesce(sum(margin), 0.0) AS margin
FROM scoped
GROUP BY GROUPING SETS ((region, category, subcategory, brand, price_tier), (region, category, subcategory, brand),
                        (region, category, subcategory), (region, category))
"""

SKU_GROSS_MARGIN_SQL = "WITH" + SALES_CTES_SQL + """
SELECT region, sku_id, any_value(category) AS category, avg(gm_pct) AS gm FROM scoped GROUP BY region, sku_id
"""

GROSS_MARGIN_HISTOGRAM_SQL = "WITH" + SALES_CTES_SQL + """,
gm AS (SELECT region, sku_id, any_value(category) AS category, avg(gm_pct) AS gm FROM scoped GROUP BY region, sku_id),
b AS (SELECT region, category, min(gm) AS lo, max(gm) AS hi FROM gm WHERE gm IS NOT NULL GROUP BY ALL),
binned AS (
  SELECT g.region, g.category, b.lo, b.hi,
    CAST(CASE WHEN b.hi > b.lo THEN least(greatest(floor((g.gm - b.lo) / ((b.hi - b.lo) / 30)) + 1, 1), 30) ELSE 1 END AS INTEGER) AS bin
  FROM gm g JOIN b USING (region, category) WHERE g.gm IS NOT NULL
)
SELECT region, category, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
  count(*) AS skus
FROM binned GROUP BY region, category, bin, lo, hi
"""

KPI_SUMMARY_APPROX_SQL = "WITH" + SALES_CTES_SQL + """
SELECT region, count(DISTINCT store_id) AS stores, count(DISTINCT sku_id) AS skus,
  count(DISTINCT CASE WHEN qty > 0 THEN store_id || '|' || sku_id END) AS pairs, 100 * avg(promo_flag) AS promo_rate
FROM scoped GROUP BY region
"""
