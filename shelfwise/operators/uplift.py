"""Uplift estimation: routing, the elasticity proxy, a reproducible bootstrap
and the capture curves behind the uplift charts.

A scope is a region scope and a category.  All scopes are answered in one job:
rows are tagged with their region scopes and grouped by scope and SKU.

The bootstrap draws are derived from an md5 of (seed, SKU, replicate, draw),
so they do not depend on partitioning.  A SKU's recent values (at most one per
store and week) are gathered into one row and drawn from there, so only the
values are shuffled, never the many more draws.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    BOOTSTRAP_MIN_ROWS,
    BOOTSTRAP_REPLICATES,
    BOOTSTRAP_SEED,
    ELASTICITY_MIN_ROWS,
    ELASTICITY_PRIOR,
    TOP_CAPTURE_SKUS,
    UPLIFT_BAND,
    UPLIFT_MIN_ARM,
    UPLIFT_MIN_ROWS,
    UPLIFT_PROXY_DISCOUNT,
    UPLIFT_PROXY_MIN_CONTROL_ROWS,
    UPLIFT_RECENT_WEEKS,
)
from ..functions.hashing import md5_int
from ..functions.ranking import rank_within
from ..functions.scopes import with_region_scope
from .enrich import SALES_CTES_SQL, region_scope_labels
from .pricing import elasticity_aggregates, finish_elasticity, recent_in_scopes

SCOPE = ["region", "category"]

UPLIFT_COLUMNS = (
    "region",
    "category",
    "sku_id",
    "brand",
    "price_tier",
    "base_price",
    "cogs",
    "pred_incremental_margin",
    "baseline_margin",
    "upl_ci_low",
    "upl_ci_high",
    "method",
)


def scope_grid(stores: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Every region scope x product category."""
    return product_dim.select("category").distinct().withColumn("region", F.explode(region_scope_labels(stores)))


def uplift_route(
    enriched: DataFrame,
    grid: DataFrame,
    min_rows: int = UPLIFT_MIN_ROWS,
    min_arm: int = UPLIFT_MIN_ARM,
) -> DataFrame:
    """Per scope: rows, promoted and control rows and the estimation route.

    NULL route under ``min_rows`` rows; ``elasticity-proxy`` when either arm
    has fewer than ``min_arm`` rows; else ``t-learner``.
    """
    counts = (
        with_region_scope(enriched.select("region", "category", "promo_flag"))
        .groupBy(*SCOPE)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("promo_flag") == 1).alias("n_promo"))
    )
    out = grid.select(*SCOPE).join(counts, SCOPE, "left").select(
        *SCOPE,
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_promo", F.lit(0)).cast("bigint").alias("n_promo"),
    )
    out = out.withColumn("n_control", F.col("n_rows") - F.col("n_promo"))
    route = (
        F.when(F.col("n_rows") < min_rows, F.lit(None).cast("string"))
        .when((F.col("n_promo") < min_arm) | (F.col("n_control") < min_arm), "elasticity-proxy")
        .otherwise("t-learner")
    )
    return out.withColumn("route", route)


def proxy_margin(units: Column, beta: Column, discount: float) -> Column:
    """Margin gained by selling at ``discount``, from ``base_price`` and ``cogs`` of the row."""
    price, cogs = F.col("base_price"), F.col("cogs")
    return ((1 - discount) * price - cogs) * units * F.pow(F.lit(1 - discount), beta) - (price - cogs) * units


def uplift_proxy(
    enriched: DataFrame,
    product_dim: DataFrame,
    discount: float = UPLIFT_PROXY_DISCOUNT,
    band: float = UPLIFT_BAND,
    min_control_rows: int = UPLIFT_PROXY_MIN_CONTROL_ROWS,
    min_rows: int = ELASTICITY_MIN_ROWS,
    prior: float = ELASTICITY_PRIOR,
) -> DataFrame:
    """Incremental margin of a ``discount`` promotion predicted from elasticity, per scope and SKU.

    p = (price_after - cogs) * units * (1-d)^beta - (base_price - cogs) * units,
    with units from the last eight unpromoted rows; band p +/- 20% of |p|.
    SKUs need ``min_control_rows`` unpromoted rows in the scope and a unit cost.
    """
    sales = enriched.select("region", "category", "sku_id", "store_id", "week_num", "promo_flag", "qty", "margin")
    fit = finish_elasticity(
        with_region_scope(enriched.select("region", "category", "sku_id", "promo_flag", "price", "qty")).groupBy(*SCOPE, "sku_id").agg(
            *elasticity_aggregates(), F.count_if(F.col("promo_flag") == 0).alias("n_control")
        ),
        min_rows,
        prior,
    ).filter(F.col("n_control") >= min_control_rows)
    recent = (
        recent_in_scopes(sales, ["region", "category", "sku_id"])
        .groupBy(*SCOPE, "sku_id")
        .agg(F.avg("qty").alias("_qty"), F.avg("margin").alias("baseline_margin"))
    )
    attrs = product_dim.select("sku_id", "brand", "price_tier", "base_price", "cogs")
    rows = fit.join(recent, [*SCOPE, "sku_id"]).join(attrs, "sku_id").filter(F.col("cogs").isNotNull())
    p = proxy_margin(F.greatest(F.col("_qty"), F.lit(1.0)), F.col("beta_used"), discount)
    return rows.withColumn("pred_incremental_margin", p).select(
        "region",
        "category",
        "sku_id",
        "brand",
        "price_tier",
        "base_price",
        "cogs",
        "pred_incremental_margin",
        "baseline_margin",
        (F.col("pred_incremental_margin") - band * F.abs("pred_incremental_margin")).alias("upl_ci_low"),
        (F.col("pred_incremental_margin") + band * F.abs("pred_incremental_margin")).alias("upl_ci_high"),
        F.lit("elasticity-proxy").alias("method"),
    )


def recent_scope_rows(enriched: DataFrame, value_col: str = "margin", recent_weeks: int = UPLIFT_RECENT_WEEKS) -> DataFrame:
    """Rows of each scope from its greatest week minus ``recent_weeks - 1`` on, value not NULL."""
    scoped = with_region_scope(
        enriched.select("region", "category", "sku_id", "store_id", "week_num", F.col(value_col).alias("value"))
    )
    last = scoped.groupBy(*SCOPE).agg(F.max("week_num").alias("_last"))
    return (
        scoped.join(F.broadcast(last), SCOPE)
        .filter(F.col("week_num") >= F.col("_last") - (recent_weeks - 1))
        .filter(F.col("value").isNotNull())
        .drop("_last")
    )


def bootstrap_interval(
    values: DataFrame,
    keys: list[str] = ["region", "category", "sku_id"],
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = BOOTSTRAP_SEED,
    band: float = UPLIFT_BAND,
    min_rows: int = BOOTSTRAP_MIN_ROWS,
) -> DataFrame:
    """10th-90th percentile interval of bootstrap means of ``value`` per key.

    ``values`` holds the key columns, ``week_num``, ``store_id`` and ``value``.
    Values are numbered 1..n by week then store; draw j of replicate r takes
    value 1 + (md5("seed:sku:r:j") mod n).  Percentiles interpolate linearly.
    Under ``min_rows`` values the interval is the mean +/- 20% of its size.
    """
    ordered = F.array_sort(F.collect_list(F.struct("week_num", "store_id", "value")))["value"]
    # Dealt out by key once: a SKU's draws, their means and its interval are then made where its values are.
    per_key = values.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), ordered.alias("_values")
    )
    draws = per_key.withColumn("_r", F.explode(F.sequence(F.lit(1), F.lit(replicates)))).withColumn(
        "_j", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))
    )
    text = F.concat_ws(":", F.lit(str(seed)), F.col("sku_id"), F.col("_r").cast("string"), F.col("_j").cast("string"))
    picked = F.get("_values", F.pmod(md5_int(text), F.col("n")).cast("int"))
    rep_means = draws.groupBy(*keys, "n", "mean", "_r").agg(F.avg(picked).alias("_m"))
    ci = rep_means.groupBy(*keys, "n", "mean").agg(
        F.percentile("_m", 0.1).alias("_lo"), F.percentile("_m", 0.9).alias("_hi")
    )
    m = F.col("mean")
    return ci.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") < min_rows, m - band * F.abs(m)).otherwise(F.col("_lo")).alias("ci_low"),
        F.when(F.col("n") < min_rows, m + band * F.abs(m)).otherwise(F.col("_hi")).alias("ci_high"),
    )


def uplift_matrix(uplift: DataFrame) -> DataFrame:
    """Uplift with the distances from the prediction to each interval bound."""
    p = F.col("pred_incremental_margin")
    return uplift.select(
        "region",
        "category",
        "sku_id",
        "pred_incremental_margin",
        (p - F.col("upl_ci_low")).alias("err_minus"),
        (F.col("upl_ci_high") - p).alias("err_plus"),
        "base_price",
        "price_tier",
        "brand",
        "method",
    )


def _by_uplift(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col("pred_incremental_margin").desc(), F.col("sku_id").asc())


def capture_curve(uplift: DataFrame) -> DataFrame:
    """Per scope, SKUs by uplift: rank, positive uplift and cumulative share (%) of it.

    Ranks and running sums come from ``rank_within``, so a scope with very many
    SKUs is spread over many tasks.
    """
    pos = F.greatest(F.col("pred_incremental_margin"), F.lit(0.0))
    rows = uplift.select(*SCOPE, "sku_id", "pred_incremental_margin").withColumn("pos", pos)
    order = [F.col("pred_incremental_margin").desc(), F.col("sku_id").asc()]
    ranked = rank_within(rows, SCOPE, order, sum_col="pos", running_col="_running")
    totals = scope_positive_totals(uplift)
    return ranked.join(totals, SCOPE).select(
        *SCOPE,
        F.col("rank").cast("int").alias("rank"),
        "sku_id",
        "pred_incremental_margin",
        "pos",
        F.when(F.col("total_pos_uplift") > 0, F.col("_running") * 100 / F.col("total_pos_uplift"))
        .otherwise(F.lit(0.0))
        .alias("cum_pct"),
    )


def scope_positive_totals(uplift: DataFrame, keys: list[str] = SCOPE) -> DataFrame:
    return uplift.groupBy(*keys).agg(
        F.sum(F.greatest(F.col("pred_incremental_margin"), F.lit(0.0))).alias("total_pos_uplift")
    )


def top_uplift(uplift: DataFrame, n: int, keys: list[str] = SCOPE) -> DataFrame:
    """The ``n`` SKUs of highest uplift per scope (ties by sku_id), with ``rank``."""
    return uplift.withColumn("rank", F.row_number().over(_by_uplift(keys))).filter(F.col("rank") <= n)


def top_capture(uplift: DataFrame, n: int = TOP_CAPTURE_SKUS) -> DataFrame:
    """Top ``n`` SKUs per scope with attributes and the share of positive uplift they capture."""
    top = top_uplift(uplift, n)
    totals = scope_positive_totals(uplift)
    top_pos = top.groupBy(*SCOPE).agg(
        F.sum(F.greatest(F.col("pred_incremental_margin"), F.lit(0.0))).alias("_top_pos")
    )
    capture = F.when(
        F.col("total_pos_uplift") > 0,
        100 * F.col("_top_pos") / F.greatest(F.col("total_pos_uplift"), F.lit(1e-9)),
    ).otherwise(F.lit(0.0))
    return (
        top.join(totals, SCOPE)
        .join(top_pos, SCOPE)
        .select(
            *SCOPE,
            F.col("rank").cast("int").alias("rank"),
            "sku_id",
            "brand",
            "base_price",
            "cogs",
            "pred_incremental_margin",
            "upl_ci_low",
            "upl_ci_high",
            "baseline_margin",
            "method",
            "total_pos_uplift",
            capture.alias("capture_pct"),
        )
    )


# Reference SQL (DuckDB) of the uplift reports; see ``enrich.SALES_CTES_SQL``.
UPLIFT_PROXY_CTE_SQL = """,
scope_grid AS (SELECT r.region, c.category FROM region_scopes r, (SELECT DISTINCT category FROM product_dim) c),
route AS (
  SELECT g.region, g.category, coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_promo, 0) AS n_promo,
    coalesce(s.n_rows, 0) - coalesce(s.n_promo, 0) AS n_control,
    CASE WHEN coalesce(s.n_rows, 0) < 500 THEN NULL
         WHEN coalesce(s.n_promo, 0) < 150 OR coalesce(s.n_rows, 0) - coalesce(s.n_promo, 0) < 150 THEN 'elasticity-proxy'
         ELSE 't-learner' END AS route
  FROM scope_grid g
  LEFT JOIN (SELECT region, category, count(*) AS n_rows, count(*) FILTER (WHERE promo_flag = 1) AS n_promo
             FROM scoped GROUP BY ALL) s USING (region, category)
),
pfit AS (
  SELECT region, category, sku_id,
    count(*) FILTER (WHERE qty > 0 AND price > 0) AS n,
    count(*) FILTER (WHERE promo_flag = 0) AS n_control,
    regr_slope(CASE WHEN qty > 0 AND price > 0 THEN ln(qty) END, CASE WHEN qty > 0 AND price > 0 THEN ln(price) END) AS slope,
    min(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmin,
    max(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmax
  FROM scoped GROUP BY ALL
),
precent AS (
  SELECT region, category, sku_id, greatest(avg(qty), 1.0) AS base_units, avg(margin) AS baseline_margin
  FROM (SELECT *, row_number() OVER (PARTITION BY region, category, sku_id ORDER BY week_num DESC, store_id DESC) AS rn
        FROM scoped WHERE promo_flag = 0)
  WHERE rn <= 8 GROUP BY ALL
),
proxy_in AS (
  SELECT f.region, f.category, f.sku_id, d.brand, d.price_tier, d.base_price, d.cogs, r.base_units, r.baseline_margin,
    coalesce(CASE WHEN f.n >= 12 AND f.pmin < f.pmax THEN f.slope END, -1.2) AS beta
  FROM pfit f JOIN precent r USING (region, category, sku_id) JOIN product_dim d USING (sku_id)
  WHERE f.n_control >= 5 AND d.cogs IS NOT NULL
),
proxy AS (
  SELECT region, category, sku_id, brand, price_tier, base_price, cogs, p AS pred_incremental_margin, baseline_margin,
    p - 0.2 * abs(p) AS upl_ci_low, p + 0.2 * abs(p) AS upl_ci_high, 'elasticity-proxy' AS method
  FROM (SELECT *, (0.85 * base_price - cogs) * base_units * pow(0.85, beta) - (base_price - cogs) * base_units AS p FROM proxy_in)
)
"""

PROXY_BASE_SQL = "WITH" + SALES_CTES_SQL + UPLIFT_PROXY_CTE_SQL

UPLIFT_ROUTE_SQL = PROXY_BASE_SQL + "SELECT * FROM route"
UPLIFT_PROXY_SQL = PROXY_BASE_SQL + "SELECT * FROM proxy"
UPLIFT_MATRIX_SQL = PROXY_BASE_SQL + """
SELECT region, category, sku_id, pred_incremental_margin, pred_incremental_margin - upl_ci_low AS err_minus,
  upl_ci_high - pred_incremental_margin AS err_plus, base_price, price_tier, brand, method
FROM proxy
"""
CAPTURE_CURVE_SQL = PROXY_BASE_SQL + """,
r AS (
  SELECT region, category, sku_id, pred_incremental_margin, greatest(pred_incremental_margin, 0) AS pos,
    row_number() OVER (PARTITION BY region, category ORDER BY pred_incremental_margin DESC, sku_id ASC) AS rank
  FROM proxy
)
SELECT region, category, CAST(rank AS INTEGER) AS rank, sku_id, pred_incremental_margin, pos,
  CASE WHEN sum(pos) OVER (PARTITION BY region, category) > 0
       THEN 100 * sum(pos) OVER (PARTITION BY region, category ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            / sum(pos) OVER (PARTITION BY region, category)
       ELSE 0.0 END AS cum_pct
FROM r
"""
TOP_CAPTURE_SQL = PROXY_BASE_SQL + """,
r AS (
  SELECT *, row_number() OVER (PARTITION BY region, category ORDER BY pred_incremental_margin DESC, sku_id ASC) AS rank,
    sum(greatest(pred_incremental_margin, 0)) OVER (PARTITION BY region, category) AS total_pos_uplift
  FROM proxy
),
top AS (SELECT * FROM r WHERE rank <= 10)
SELECT region, category, CAST(rank AS INTEGER) AS rank, sku_id, brand, base_price, cogs, pred_incremental_margin,
  upl_ci_low, upl_ci_high, baseline_margin, method, total_pos_uplift,
  CASE WHEN total_pos_uplift > 0
       THEN 100 * sum(greatest(pred_incremental_margin, 0)) OVER (PARTITION BY region, category) / greatest(total_pos_uplift, 1e-9)
       ELSE 0.0 END AS capture_pct
FROM top
"""

BOOTSTRAP_INTERVAL_SQL = "WITH" + SALES_CTES_SQL + """,
scope_last AS (SELECT region, category, max(week_num) AS last_w FROM scoped GROUP BY ALL),
vals AS (
  SELECT s.region, s.category, s.sku_id, s.margin AS value,
    row_number() OVER (PARTITION BY s.region, s.category, s.sku_id ORDER BY s.week_num, s.store_id) AS k
  FROM scoped s JOIN scope_last l USING (region, category)
  WHERE s.week_num >= l.last_w - 7 AND s.margin IS NOT NULL
),
stats AS (SELECT region, category, sku_id, count(*) AS n, avg(value) AS mean FROM vals GROUP BY ALL),
draws AS (
  SELECT st.region, st.category, st.sku_id, r.r, j.j,
    1 + CAST(('0x' || substr(md5('42:' || st.sku_id || ':' || r.r || ':' || j.j), 1, 8)) AS BIGINT) % st.n AS k
  FROM stats st, range(1, 21) r(r), range(1, st.n + 1) j(j)
  WHERE st.n >= 5
),
reps AS (
  SELECT d.region, d.category, d.sku_id, d.r, avg(v.value) AS m
  FROM draws d JOIN vals v USING (region, category, sku_id, k) GROUP BY ALL
),
ci AS (
  SELECT region, category, sku_id, quantile_cont(m, 0.1) AS lo, quantile_cont(m, 0.9) AS hi FROM reps GROUP BY ALL
)
SELECT s.region, s.category, s.sku_id, s.n, s.mean,
  CASE WHEN s.n < 5 THEN s.mean - 0.2 * abs(s.mean) ELSE c.lo END AS ci_low,
  CASE WHEN s.n < 5 THEN s.mean + 0.2 * abs(s.mean) ELSE c.hi END AS ci_high
FROM stats s LEFT JOIN ci c USING (region, category, sku_id)
"""
