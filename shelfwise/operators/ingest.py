"""Ingest of the weekly sales feed and the product master.

The feed arrives store by store, with exact repeats, restatements (a later
``loaded_at`` for the same store, SKU and week), malformed week ids and
invalid lines.  Every line is checked once (``checked_lines``); the clean
table, the quarantine, the restatement audit and the feed issue counts are all
derived from that one checked frame.

Scale: the latest-version rule is one ``row_number`` window keyed by store,
SKU and week.  The key is fine-grained, so a store holding a large share of the
lines does not make a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import VALID_MECHANICS
from ..functions.weeks import week_id_from, week_id_is_wellformed, week_num_from
from .enrich import SALES_CTES_SQL

# Order between versions of a line: latest loaded_at, then greater qty, then
# greater price.  The delivered week id settles the rest: lines equal in
# store, SKU, week id and load time are copies, so the order is total.
VERSION_ORDER = ("loaded_at", "qty", "price", "week_id")

CLEAN_KEY = ("store_id", "sku_id", "week_num")

DELIVERED_COLUMNS = (
    "store_id",
    "sku_id",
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


def normalise_brand(brand: Column) -> Column:
    """Trim and collapse inner runs of white space to a single space."""
    return F.regexp_replace(F.regexp_replace(brand, r"^\s+|\s+$", ""), r"\s+", " ")


def product_dimension(products: DataFrame) -> DataFrame:
    """Validated product dimension: normalised brand, a case-free brand key and cost status."""
    brand = normalise_brand(F.col("brand"))
    return products.select(
        "sku_id",
        "ean",
        F.trim("category").alias("category"),
        F.trim("subcategory").alias("subcategory"),
        brand.alias("brand"),
        F.lower(brand).alias("brand_key"),
        F.trim("price_tier").alias("price_tier"),
        "base_price",
        "cogs",
        F.when(F.col("cogs").isNull(), "missing")
        .when(F.col("cogs") > F.col("base_price"), "above_price")
        .otherwise("ok")
        .alias("cogs_status"),
        "launch_date",
    )


def normalised_mechanic(mechanic: Column) -> Column:
    return F.upper(F.trim(mechanic))


def checked_lines(epos: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Every feed line with ``week_num``, the normalised ``mechanic`` and ``reason``.

    ``reason`` is the first validation rule the line breaks, or NULL for a
    valid line.  Rules in order: unknown_store, unknown_sku, bad_price,
    bad_qty, bad_mechanic, flag_mismatch.
    """
    store_keys = stores.select("store_id", F.lit(True).alias("_known_store"))
    sku_keys = products.select("sku_id", F.lit(True).alias("_known_sku"))
    mech = F.col("mechanic")
    expected_flag = F.when(mech != "NONE", 1).otherwise(0)
    lines = (
        epos.withColumn("week_num", week_num_from(F.col("week_id"), F.col("date")))
        .withColumn("mechanic", normalised_mechanic(F.col("promo_mechanic")))
        .join(store_keys, "store_id", "left")
        .join(sku_keys, "sku_id", "left")
    )
    reason = (
        F.when(F.col("_known_store").isNull(), "unknown_store")
        .when(F.col("_known_sku").isNull(), "unknown_sku")
        .when(F.col("price").isNull() | (F.col("price") <= 0), "bad_price")
        .when(F.col("qty").isNull() | (F.col("qty") < 0), "bad_qty")
        .when(mech.isNull() | ~mech.isin(*VALID_MECHANICS), "bad_mechanic")
        .when(F.col("promo_flag").isNull() | (F.col("promo_flag") != expected_flag), "flag_mismatch")
    )
    return lines.withColumn("reason", reason).drop("_known_store", "_known_sku")


def keep_latest(rows: DataFrame, order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """One row per store, SKU and week: the first row in descending ``order``.

    Rows are dealt out by key first.  Left to itself, Spark would also sort them
    before the shuffle, to drop the few older versions early, and spill on large
    input files.  SKUs lead the sort, so rows of one product lie together; their
    hash comes first, since Spark compares numbers much faster than text.
    """
    w = Window.partitionBy(F.xxhash64("sku_id"), "sku_id", "store_id", "week_num").orderBy(*[F.col(c).desc() for c in order])
    return rows.repartition(*CLEAN_KEY).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per store, SKU and week: the latest valid version of the line."""
    return keep_latest(valid).select(
        "store_id",
        "sku_id",
        F.col("week_num").cast("int").alias("week_num"),
        week_id_from(F.col("week_num")).alias("week_id"),
        "date",
        "price",
        "promo_flag",
        F.col("mechanic").alias("promo_mechanic"),
        "qty",
        "pull_forward_next",
        "baskets",
        "stock_on_hand",
        "loaded_at",
    )


def clean_sales(epos: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """The clean sales table: valid lines, repeats collapsed, latest version per key.

    Weeks without a valid line stay absent; nothing is zero-filled.
    """
    checked = checked_lines(epos, products, stores)
    return latest_versions(checked.filter(F.col("reason").isNull()))


def invalid_lines(checked: DataFrame) -> DataFrame:
    """Invalid lines with their delivered values, week_num and first broken rule."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "store_id",
        "sku_id",
        "week_id",
        "loaded_at",
        "week_num",
        "date",
        "price",
        "promo_flag",
        "promo_mechanic",
        "qty",
        "reason",
    )


def quarantine(checked: DataFrame) -> DataFrame:
    """The invalid lines, repeated ones once."""
    return invalid_lines(checked).distinct()


def epos_quarantine(epos: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    return quarantine(checked_lines(epos, products, stores))


def restated_keys(checked: DataFrame) -> DataFrame:
    """Store-SKU-week keys with two or more distinct valid lines, with first and final version.

    A distinct line is identified by its delivered ``week_id`` and ``loaded_at``
    (lines equal in store, SKU, week id and load time are copies).  The first
    version loads earliest (then fewer units, lower price); the final one is
    the version the clean table keeps.  One shuffle by key serves the count
    and both orderings; the pivot to one row per key is a hash aggregate.
    """
    key = list(CLEAN_KEY)
    lines = (
        checked.filter(F.col("reason").isNull())
        .select(*key, "week_id", "loaded_at", "qty", "price")
        .dropDuplicates([*key, "week_id", "loaded_at"])
    )
    by_key = Window.partitionBy(*key)
    first_w = by_key.orderBy(F.col("loaded_at").asc(), F.col("qty").asc(), F.col("price").asc())
    final_w = by_key.orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    marked = (
        lines.withColumn("_versions", F.count(F.lit(1)).over(by_key))
        .filter(F.col("_versions") >= 2)
        .withColumn("_first", F.row_number().over(first_w) == 1)
        .withColumn("_final", F.row_number().over(final_w) == 1)
        .filter(F.col("_first") | F.col("_final"))
    )

    def pick(flag: str, col: str, name: str) -> Column:
        return F.max(F.when(F.col(flag), F.col(col))).alias(name)

    return marked.groupBy(*key).agg(
        pick("_first", "qty", "first_qty"),
        pick("_first", "price", "first_price"),
        pick("_first", "loaded_at", "first_at"),
        pick("_final", "qty", "final_qty"),
        pick("_final", "price", "final_price"),
        pick("_final", "loaded_at", "final_at"),
    )


def late_restatement_audit(checked: DataFrame) -> DataFrame:
    """Per week: restated keys, net change in units and revenue, and the longest delay."""
    keys = restated_keys(checked)
    delay_days = F.floor((F.unix_micros("final_at") - F.unix_micros("first_at")) / F.lit(86_400_000_000))
    return keys.groupBy("week_num").agg(
        F.count(F.lit(1)).alias("restated_keys"),
        F.sum(F.col("final_qty") - F.col("first_qty")).cast("bigint").alias("qty_change"),
        F.sum(F.col("final_price") * F.col("final_qty") - F.col("first_price") * F.col("first_qty")).alias(
            "revenue_change"
        ),
        F.max(delay_days).cast("int").alias("max_delay_days"),
    ).select(
        F.col("week_num").cast("int").alias("week_num"),
        "restated_keys",
        "qty_change",
        "revenue_change",
        "max_delay_days",
    )


def feed_issue_counts(checked: DataFrame) -> DataFrame:
    """Per store: lines, repeated lines, restated keys, rejected lines, bad week ids, missing stock."""
    line_key = ["store_id", "sku_id", "week_id", "loaded_at"]
    per_line = checked.groupBy(*line_key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("rejected"),
        F.max((~week_id_is_wellformed(F.col("week_id"))).cast("int")).alias("bad_week_id"),
        F.max(F.col("stock_on_hand").isNull().cast("int")).alias("null_stock"),
    )
    per_store = per_line.groupBy("store_id").agg(
        F.sum("copies").alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("rejected").alias("rejected"),
        F.sum("bad_week_id").alias("bad_week_id"),
        F.sum("null_stock").alias("null_stock"),
    )
    restated = restated_keys(checked).groupBy("store_id").agg(F.count(F.lit(1)).alias("restated_keys"))
    return per_store.join(restated, "store_id", "left").select(
        "store_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("repeated_lines").cast("bigint").alias("repeated_lines"),
        F.coalesce("restated_keys", F.lit(0)).cast("bigint").alias("restated_keys"),
        F.col("rejected").cast("bigint").alias("rejected"),
        F.col("bad_week_id").cast("bigint").alias("bad_week_id"),
        F.col("null_stock").cast("bigint").alias("null_stock"),
    )


def feed_gaps(clean: DataFrame, checked: DataFrame) -> DataFrame:
    """Weeks missing from each store and SKU's clean history, one row per run of them up to the table's last week.

    ``rejected_weeks`` counts those for which only invalid lines came; the
    others never arrived.  ``est_units`` is the gap's length times the mean
    units just before and after it (before only, while it is still open).
    """
    last = clean.select(F.max("week_num")).scalar()
    series = ["store_id", "sku_id"]
    known = clean.select(*series, "week_num", "qty", F.lit(0).alias("rejected"))
    refused = checked.filter("reason is not null").select(*series, "week_num").distinct()
    refused = refused.join(known.select(*series, "week_num"), [*series, "week_num"], "left_anti").filter(F.col("week_num") <= last)
    rows = known.unionByName(refused.withColumns({"qty": F.lit(None).cast("bigint"), "rejected": F.lit(1)}))
    order = Window.partitionBy(*series).orderBy("week_num")
    so_far = F.sum("rejected").over(order.rowsBetween(Window.unboundedPreceding, 0))
    every = F.sum("rejected").over(Window.partitionBy(*series))
    counted = rows.withColumns({"so_far": so_far, "every": every}).filter("rejected = 0")
    following = counted.select(
        *series,
        (F.col("week_num") + 1).alias("first_week"),
        (F.coalesce(F.lead("week_num").over(order), last + 1) - F.col("week_num") - 1).alias("weeks"),
        (F.coalesce(F.lead("so_far").over(order), F.col("every")) - F.col("so_far")).alias("rejected_weeks"),
        F.lead("week_num").over(order).isNull().alias("still_open"),
        ((F.col("qty") + F.coalesce(F.lead("qty").over(order), F.col("qty"))) / 2).alias("usual"),
    )
    return following.filter("weeks > 0").select(
        *series,
        F.col("first_week").cast("int").alias("first_week"),
        F.col("weeks").cast("int").alias("weeks"),
        F.col("rejected_weeks").cast("int").alias("rejected_weeks"),
        "still_open",
        (F.col("weeks") * F.col("usual")).alias("est_units"),
    )


# Reference SQL (DuckDB) of the feed audits; see ``enrich.SALES_CTES_SQL``.
_RESTATED_CTE_SQL = """,
valid_lines AS (SELECT DISTINCT * FROM checked WHERE reason IS NULL),
versions AS (
  SELECT *,
    row_number() OVER (PARTITION BY store_id, sku_id, week_num ORDER BY loaded_at ASC, qty ASC, price ASC) AS first_rn,
    row_number() OVER (PARTITION BY store_id, sku_id, week_num
      ORDER BY loaded_at DESC, qty DESC, price DESC, promo_flag DESC, mechanic DESC, pull_forward_next DESC,
               baskets DESC, stock_on_hand DESC NULLS LAST, date DESC, week_id DESC) AS final_rn,
    count(*) OVER (PARTITION BY store_id, sku_id, week_num) AS n_versions
  FROM valid_lines
),
restated AS (
  SELECT f.store_id, f.sku_id, f.week_num, f.qty AS first_qty, f.price AS first_price, f.loaded_at AS first_at,
    l.qty AS final_qty, l.price AS final_price, l.loaded_at AS final_at
  FROM versions f JOIN versions l USING (store_id, sku_id, week_num)
  WHERE f.first_rn = 1 AND l.final_rn = 1 AND f.n_versions >= 2
)
"""

LATE_RESTATEMENT_AUDIT_SQL = "WITH" + SALES_CTES_SQL + _RESTATED_CTE_SQL + """
SELECT week_num, count(*) AS restated_keys, sum(final_qty - first_qty) AS qty_change,
  sum(final_price * final_qty - first_price * first_qty) AS revenue_change,
  CAST(max(floor(epoch(final_at - first_at) / 86400)) AS INTEGER) AS max_delay_days
FROM restated GROUP BY week_num
"""

FEED_ISSUE_COUNTS_SQL = "WITH" + SALES_CTES_SQL + _RESTATED_CTE_SQL + """,
distinct_lines AS (SELECT DISTINCT * FROM checked),
per_store AS (
  SELECT store_id, count(*) AS n_distinct,
    count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(week_id), '[Ww][0-9]+'), false)) AS bad_week_id,
    count(*) FILTER (WHERE stock_on_hand IS NULL) AS null_stock
  FROM distinct_lines GROUP BY store_id
),
all_lines AS (SELECT store_id, count(*) AS lines FROM epos GROUP BY store_id),
restated_per_store AS (SELECT store_id, count(*) AS restated_keys FROM restated GROUP BY store_id)
SELECT a.store_id, a.lines, a.lines - p.n_distinct AS repeated_lines, coalesce(r.restated_keys, 0) AS restated_keys,
  p.rejected, p.bad_week_id, p.null_stock
FROM all_lines a JOIN per_store p USING (store_id) LEFT JOIN restated_per_store r USING (store_id)
"""

INCREMENTAL_INGEST_SQL = "WITH" + SALES_CTES_SQL + """,
delivered AS (SELECT DISTINCT *, CAST(date_trunc('week', loaded_at) AS DATE) AS delivery FROM checked),
keys AS (
  SELECT DISTINCT store_id, sku_id, week_num, delivery,
    min(delivery) OVER (PARTITION BY store_id, sku_id, week_num) AS first_delivery
  FROM delivered WHERE reason IS NULL
),
changes AS (
  SELECT delivery, count(*) FILTER (WHERE delivery = first_delivery) AS inserted,
    count(*) FILTER (WHERE delivery > first_delivery) AS updated, count(DISTINCT week_num) AS weeks_rewritten
  FROM keys GROUP BY delivery
),
received AS (
  SELECT delivery, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM delivered GROUP BY delivery
)
SELECT delivery, lines, rejected, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
  coalesce(weeks_rewritten, 0) AS weeks_rewritten, sum(coalesce(inserted, 0)) OVER (ORDER BY delivery) AS table_rows
FROM received LEFT JOIN changes USING (delivery)
"""

FEED_GAPS_SQL = "WITH" + SALES_CTES_SQL + """,
held AS (
  SELECT store_id, sku_id, week_num, qty,
    lead(week_num) OVER (PARTITION BY store_id, sku_id ORDER BY week_num) AS next_week,
    lead(qty) OVER (PARTITION BY store_id, sku_id ORDER BY week_num) AS next_qty
  FROM clean
),
gaps AS (
  SELECT store_id, sku_id, week_num + 1 AS first_week, coalesce(next_week, lw + 1) - week_num - 1 AS weeks,
    next_week IS NULL AS still_open, (qty + coalesce(next_qty, qty)) / 2.0 AS usual
  FROM held, last_week WHERE coalesce(next_week, lw + 1) - week_num > 1
),
refused AS (SELECT DISTINCT store_id, sku_id, week_num FROM checked WHERE reason IS NOT NULL)
SELECT g.store_id, g.sku_id, g.first_week, g.weeks, count(r.week_num) AS rejected_weeks, g.still_open, g.weeks * g.usual AS est_units
FROM gaps g LEFT JOIN refused r
  ON r.store_id = g.store_id AND r.sku_id = g.sku_id AND r.week_num BETWEEN g.first_week AND g.first_week + g.weeks - 1
GROUP BY g.store_id, g.sku_id, g.first_week, g.weeks, g.still_open, g.usual
"""
