"""Price elasticity, baselines and discount depth.

Elasticity is a regression aggregate (``regr_slope``) per scope and SKU, so
each SKU's fit is one map-side-combined aggregate with no per-SKU loop.  The
"last eight unpromoted rows" baseline is a per-group top-k, which Spark runs
as a partial limit before the shuffle, so even a SKU with a huge history only
ships eight rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    BASELINE_RECENT_ROWS,
    DISCOUNT_ARMS,
    ELASTICITY_MIN_ROWS,
    ELASTICITY_PRIOR,
    MECHANIC_DISCOUNTS,
)
from ..functions.scopes import with_region_scope
from .enrich import SALES_CTES_SQL

# Candidates the tuner evaluates: mechanic name and its discount.
TUNER_MECHANICS = ("PCT10", "PCT15", "PCT20")


def elasticity_aggregates() -> list[Column]:
    """Aggregates for ``finish_elasticity``: usable rows and the log-log OLS slope.

    Usable rows have qty > 0 and price > 0; the price range detects a
    constant price, where the slope is undefined.
    """
    ok = (F.col("qty") > 0) & (F.col("price") > 0)
    ln_q = F.when(ok, F.ln(F.col("qty").cast("double")))
    ln_p = F.when(ok, F.ln("price"))
    return [
        F.count_if(ok).alias("n"),
        F.regr_slope(ln_q, ln_p).alias("_slope"),
        F.min(F.when(ok, F.col("price"))).alias("_pmin"),
        F.max(F.when(ok, F.col("price"))).alias("_pmax"),
    ]


def finish_elasticity(df: DataFrame, min_rows: int = ELASTICITY_MIN_ROWS, prior: float = ELASTICITY_PRIOR) -> DataFrame:
    """Turn ``elasticity_aggregates`` into ``beta`` (NULL when not estimable), ``beta_used`` and ``elastic``."""
    beta = F.when((F.col("n") >= min_rows) & (F.col("_pmin") < F.col("_pmax")), F.col("_slope"))
    return (
        df.withColumn("beta", beta)
        .withColumn("beta_used", F.coalesce(F.col("beta"), F.lit(prior)))
        .withColumn("elastic", F.abs(F.col("beta_used")) > 1)
        .drop("_slope", "_pmin", "_pmax")
    )


def price_elasticity(
    sales: DataFrame, min_rows: int = ELASTICITY_MIN_ROWS, prior: float = ELASTICITY_PRIOR
) -> DataFrame:
    """Per region scope and SKU: log-log price elasticity of units, stores pooled.

    ``sales`` needs region, sku_id, price and qty.  ``beta`` is NULL below
    ``min_rows`` usable rows or at a constant price; ``beta_used`` falls back
    to the prior.
    """
    agg = (
        with_region_scope(sales.select("region", "sku_id", "price", "qty"))
        .groupBy("region", "sku_id")
        .agg(*elasticity_aggregates())
    )
    return finish_elasticity(agg, min_rows, prior).select(
        "region", "sku_id", F.col("n").cast("bigint").alias("n"), "beta", "beta_used", "elastic"
    )


def baseline_units_all(clean: DataFrame) -> DataFrame:
    """Per SKU: mean qty of all its rows in every region, promoted or not; units floored at 1."""
    return clean.groupBy("sku_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg("qty").alias("base_qty"),
    ).withColumn("base_units", F.greatest(F.col("base_qty"), F.lit(1.0)))


def recent_unpromoted(rows: DataFrame, keys: list[str], n: int = BASELINE_RECENT_ROWS) -> DataFrame:
    """The last ``n`` unpromoted rows per ``keys``, ordered by week_num then store_id.

    Rows are dealt out by key before they are sorted; sorting whole input files
    would spill.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("week_num").desc(), F.col("store_id").desc())
    return (
        rows.filter(F.col("promo_flag") == 0)
        .repartition(*keys)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .drop("_rn")
    )


def recent_in_scopes(sales: DataFrame, keys: list[str], n: int = BASELINE_RECENT_ROWS) -> DataFrame:
    """``recent_unpromoted`` per region scope; ``keys`` include region.

    The last rows of all regions are among the last ones of each region, so only
    those get a copy per scope.
    """
    return recent_unpromoted(with_region_scope(recent_unpromoted(sales, keys, n)), keys, n)


def baseline_units_recent(enriched: DataFrame, n: int = BASELINE_RECENT_ROWS) -> DataFrame:
    """Per region scope and SKU: baseline units and margin from the last ``n`` unpromoted rows.

    Without such rows the baseline is the SKU's mean qty over all regions and
    the margin is NULL.  Units are floored at 1.
    """
    sales = enriched.select("region", "sku_id", "store_id", "week_num", "promo_flag", "qty", "margin")
    recent = (
        recent_in_scopes(sales, ["region", "sku_id"], n)
        .groupBy("region", "sku_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("qty").alias("_recent_qty"),
            F.avg("margin").alias("base_margin"),
        )
    )
    present = with_region_scope(sales.select("region", "sku_id").distinct()).distinct()
    overall = baseline_units_all(enriched).select("sku_id", F.col("base_qty").alias("_all_qty"))
    out = present.join(recent, ["region", "sku_id"], "left").join(overall, "sku_id", "left")
    base_qty = F.when(F.col("n_rows").isNotNull(), F.col("_recent_qty")).otherwise(F.col("_all_qty"))
    return out.select(
        "region",
        "sku_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        base_qty.alias("base_qty"),
        F.greatest(base_qty, F.lit(1.0)).alias("base_units"),
        "base_margin",
    )


def curve_margin(base_price: Column, cogs: Column, base_units: Column, beta: Column, d: Column) -> Column:
    """Predicted margin at discount ``d``: (price - cogs) * units * (1 - d)^beta."""
    return (base_price * (1 - d) - cogs) * base_units * F.pow(1 - d, beta)


def mechanics_array(mechanics: dict[str, float]) -> Column:
    return F.array(
        *[F.struct(F.lit(m).alias("mechanic"), F.lit(d).alias("discount")) for m, d in mechanics.items()]
    )


def discount_curve_inputs(elasticity: DataFrame, baseline: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Scope-SKU rows with beta_used, base_units, base_price and cogs."""
    return (
        elasticity.select("region", "sku_id", "beta", "beta_used")
        .join(baseline.select("region", "sku_id", "base_units"), ["region", "sku_id"])
        .join(product_dim.select("sku_id", "base_price", "cogs", "category", "brand"), "sku_id", "left")
    )


def discount_curve(inputs: DataFrame, mechanics: dict[str, float] = MECHANIC_DISCOUNTS) -> DataFrame:
    """Per scope, SKU and candidate mechanic: predicted price, units and margin (not floored)."""
    m = inputs.withColumn("_m", F.explode(mechanics_array(mechanics)))
    d = F.col("_m.discount")
    return m.select(
        "region",
        "sku_id",
        F.col("_m.mechanic").alias("mechanic"),
        d.alias("discount"),
        (F.col("base_price") * (1 - d)).alias("price"),
        (F.col("base_units") * F.pow(1 - d, F.col("beta_used"))).alias("units"),
        curve_margin(F.col("base_price"), F.col("cogs"), F.col("base_units"), F.col("beta_used"), d).alias(
            "margin"
        ),
        "base_price",
        "cogs",
        "base_units",
    )


def best_discount(curve: DataFrame, candidates: tuple[str, ...] = TUNER_MECHANICS) -> DataFrame:
    """Per scope and SKU: the candidate of highest margin (smaller discount on ties) and
    its gain over selling at the regular price.  SKUs without a cost are absent."""
    rows = curve.filter(F.col("mechanic").isin(*candidates) & F.col("margin").isNotNull())
    order = Window.partitionBy("region", "sku_id").orderBy(F.col("margin").desc(), F.col("discount").asc())
    best = rows.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1)
    no_disc = (F.col("base_price") - F.col("cogs")) * F.col("base_units")
    return best.select(
        "region",
        "sku_id",
        F.col("mechanic").alias("best_mechanic"),
        F.col("discount").alias("best_discount"),
        F.col("margin").alias("best_margin"),
        no_disc.alias("no_discount_margin"),
        (F.col("margin") - no_disc).alias("gain"),
    )


def discount_tuner_table(inputs: DataFrame, best: DataFrame) -> DataFrame:
    """One row per scope and costed SKU: elasticity, baseline, margins at 10/15/20% and the pick."""
    bp, cg, bu, beta = F.col("base_price"), F.col("cogs"), F.col("base_units"), F.col("beta_used")
    return (
        inputs.filter(F.col("cogs").isNotNull())
        .join(best.select("region", "sku_id", "best_discount", "gain"), ["region", "sku_id"], "left")
        .select(
            "region",
            "sku_id",
            "category",
            "brand",
            "beta",
            "beta_used",
            "base_units",
            *[
                curve_margin(bp, cg, bu, beta, F.lit(d)).alias(f"margin_{int(round(d * 100))}")
                for d in DISCOUNT_ARMS
            ],
            "best_discount",
            "gain",
        )
    )


def elasticity_by_category(elasticity: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per region scope and category: SKU count, estimated count, mean and median beta, elastic share."""
    return (
        elasticity.join(product_dim.select("sku_id", "category"), "sku_id", "left")
        .groupBy("region", "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("skus"),
            F.count("beta").cast("bigint").alias("estimated"),
            F.avg("beta").alias("mean_beta"),
            F.median("beta").alias("median_beta"),
            (F.avg(F.col("elastic").cast("double")) * 100).alias("elastic_pct"),
        )
    )


# Reference SQL (DuckDB) of the pricing reports; see ``enrich.SALES_CTES_SQL``.
_ELASTICITY_CTE_SQL = """,
fit AS (
  SELECT region, sku_id,
    count(*) FILTER (WHERE qty > 0 AND price > 0) AS n,
    regr_slope(CASE WHEN qty > 0 AND price > 0 THEN ln(qty) END, CASE WHEN qty > 0 AND price > 0 THEN ln(price) END) AS slope,
    min(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmin,
    max(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmax
  FROM scoped GROUP BY ALL
),
elasticity AS (
  SELECT region, sku_id, n, beta, coalesce(beta, -1.2) AS beta_used, abs(coalesce(beta, -1.2)) > 1 AS elastic
  FROM (SELECT *, CASE WHEN n >= 12 AND pmin < pmax THEN slope END AS beta FROM fit)
),
base_all AS (SELECT sku_id, count(*) AS n_rows, avg(qty) AS base_qty, greatest(avg(qty), 1.0) AS base_units FROM clean GROUP BY sku_id),
recent AS (
  SELECT region, sku_id, count(*) AS n_rows, avg(qty) AS rq, avg(margin) AS base_margin
  FROM (SELECT *, row_number() OVER (PARTITION BY region, sku_id ORDER BY week_num DESC, store_id DESC) AS rn
        FROM scoped WHERE promo_flag = 0)
  WHERE rn <= 8 GROUP BY ALL
),
base_recent AS (
  SELECT p.region, p.sku_id, coalesce(r.n_rows, 0) AS n_rows,
    CASE WHEN r.n_rows IS NOT NULL THEN r.rq ELSE a.base_qty END AS base_qty,
    greatest(CASE WHEN r.n_rows IS NOT NULL THEN r.rq ELSE a.base_qty END, 1.0) AS base_units, r.base_margin
  FROM (SELECT DISTINCT region, sku_id FROM scoped) p
  LEFT JOIN recent r USING (region, sku_id) LEFT JOIN base_all a USING (sku_id)
),
curve_in AS (
  SELECT e.region, e.sku_id, e.beta, e.beta_used, b.base_units, d.base_price, d.cogs, d.category, d.brand
  FROM elasticity e JOIN base_recent b USING (region, sku_id) LEFT JOIN product_dim d USING (sku_id)
),
curve AS (
  SELECT c.*, m.mechanic, m.discount,
    c.base_price * (1 - m.discount) AS price,
    c.base_units * pow(1 - m.discount, c.beta_used) AS units,
    (c.base_price * (1 - m.discount) - c.cogs) * c.base_units * pow(1 - m.discount, c.beta_used) AS margin
  FROM curve_in c, (VALUES ('PCT10', 0.10), ('PCT15', 0.15), ('PCT20', 0.20), ('BOGO', 0.33)) m(mechanic, discount)
),
best AS (
  SELECT region, sku_id, mechanic AS best_mechanic, discount AS best_discount, margin AS best_margin,
    (base_price - cogs) * base_units AS no_discount_margin, margin - (base_price - cogs) * base_units AS gain
  FROM (SELECT *, row_number() OVER (PARTITION BY region, sku_id ORDER BY margin DESC, discount ASC) AS rn
        FROM curve WHERE mechanic IN ('PCT10', 'PCT15', 'PCT20') AND margin IS NOT NULL)
  WHERE rn = 1
)
"""

PRICE_ELASTICITY_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + "SELECT * FROM elasticity"
BASELINE_UNITS_ALL_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + "SELECT * FROM base_all"
BASELINE_UNITS_RECENT_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + "SELECT * FROM base_recent"
DISCOUNT_CURVE_SQL = (
    "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL
    + "SELECT region, sku_id, mechanic, discount, price, units, margin FROM curve"
)
BEST_DISCOUNT_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + "SELECT * FROM best"
DISCOUNT_TUNER_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + """
SELECT c.region, c.sku_id, c.category, c.brand, c.beta, c.beta_used, c.base_units,
  (c.base_price * 0.9 - c.cogs) * c.base_units * pow(0.9, c.beta_used) AS margin_10,
  (c.base_price * 0.85 - c.cogs) * c.base_units * pow(0.85, c.beta_used) AS margin_15,
  (c.base_price * 0.8 - c.cogs) * c.base_units * pow(0.8, c.beta_used) AS margin_20,
  b.best_discount, b.gain
FROM curve_in c LEFT JOIN best b USING (region, sku_id) WHERE c.cogs IS NOT NULL
"""
ELASTICITY_BY_CATEGORY_SQL = "WITH" + SALES_CTES_SQL + _ELASTICITY_CTE_SQL + """
SELECT e.region, d.category, count(*) AS skus, count(e.beta) AS estimated, avg(e.beta) AS mean_beta,
  median(e.beta) AS median_beta, 100 * avg(CASE WHEN e.elastic THEN 1.0 ELSE 0.0 END) AS elastic_pct
FROM elasticity e LEFT JOIN product_dim d USING (sku_id) GROUP BY ALL
"""
