"""Fixed schemas of the input tables, applied on every read (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

EPOS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("week_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("promo_flag", T.IntegerType()),
        T.StructField("promo_mechanic", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("pull_forward_next", T.LongType()),
        T.StructField("baskets", T.IntegerType()),
        T.StructField("stock_on_hand", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("ean", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price_tier", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("cogs", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("opened", T.DateType()),
        T.StructField("area_m2", T.LongType()),
    ]
)

PLANS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("week_id", T.StringType()),
        T.StructField("slots", T.IntegerType()),
        T.StructField("per_cat_min", T.IntegerType()),
        T.StructField("per_brand_cap", T.IntegerType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TRIALS_SCHEMA = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

STORE_WEEKS_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("week_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("baskets_total", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "epos": EPOS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "stores": STORES_SCHEMA,
    "plans": PLANS_SCHEMA,
    "discount_trials": TRIALS_SCHEMA,
    "store_weeks": STORE_WEEKS_SCHEMA,
}

# Output of the ingest: one clean row per store, SKU and week.
CLEAN_SALES_COLUMNS = (
    "store_id",
    "sku_id",
    "week_num",
    "week_id",
    "date",
    "price",
    "promo_flag",
    "promo_mechanic",
    "qty",
    "pull_forward_next",
    "baskets",
    "stock_on_hand",
    "loaded_at",
)
