"""What past promotions really earned, and how they moved other sales.

A promotion is a SKU in one region over consecutive weeks in which some store
ran it.  Each store is measured against its own unpromoted weeks before it, so
large and small stores weigh what they earned and no forecast is involved.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASELINE_RECENT_ROWS, BOOTSTRAP_MIN_ROWS, ELASTICITY_MIN_ROWS, UPLIFT_BAND
from ..functions.scopes import with_region_scope
from .enrich import SALES_CTES_SQL

PROMOTION = ["region", "sku_id", "first_week", "last_week"]


def promotion_calendar(rows: DataFrame) -> DataFrame:
    """Every promotion's weeks and the week after it: region, sku_id, week_num, first_week and last_week."""
    weeks = rows.filter("promo_flag = 1").select("region", "sku_id", "week_num").distinct()
    order = Window.partitionBy("region", "sku_id").orderBy("week_num")
    runs = (
        weeks.withColumn("run", F.col("week_num") - F.row_number().over(order))
        .groupBy("region", "sku_id", "run")
        .agg(F.min("week_num").alias("first_week"), F.max("week_num").alias("last_week"))
    )
    return runs.drop("run").withColumn("week_num", F.explode(F.sequence("first_week", F.col("last_week") + 1)))


def promo_outcomes(enriched: DataFrame, n: int = BASELINE_RECENT_ROWS) -> DataFrame:
    """Per promotion: stores, the margin gained while it ran, the dip in the week after, and their sum.

    A store's baseline is its mean margin over its last ``n`` unpromoted rows of
    the SKU before the promotion; stores without one, and SKUs without a unit
    cost, are left out.
    """
    rows = enriched.filter("cogs is not null").select(
        "region", "sku_id", "category", "store_id", "week_num", "promo_flag", "margin_raw"
    )
    series = ["store_id", "sku_id"]
    by_flag = Window.partitionBy(*series, "promo_flag").orderBy("week_num").rowsBetween(1 - n, 0)
    earlier = Window.partitionBy(*series).orderBy("week_num").rowsBetween(Window.unboundedPreceding, -1)
    in_run = Window.partitionBy(*series, "first_week").orderBy("week_num").rowsBetween(Window.unboundedPreceding, 0)
    tagged = (
        rows.join(promotion_calendar(rows), ["region", "sku_id", "week_num"], "left")
        .repartition(*series)
        .withColumn("usual", F.when(F.col("promo_flag") == 0, F.avg("margin_raw").over(by_flag)))
        .withColumn("usual", F.last("usual", ignorenulls=True).over(earlier))
        # What was usual before a store's first row of the promotion holds for all of them.
        .withColumn("base", F.first("usual").over(in_run))
        .filter("first_week is not null and base is not null")
    )
    extra, promoted = F.col("margin_raw") - F.col("base"), F.col("promo_flag") == 1
    per_store = tagged.groupBy(*PROMOTION, "category", "store_id").agg(
        F.sum(F.when(promoted, extra)).alias("gain"),
        F.sum(F.when(F.col("week_num") > F.col("last_week"), extra).otherwise(0.0)).alias("after"),
    )
    return (
        per_store.filter("gain is not null")
        .groupBy(*PROMOTION, "category")
        .agg(F.count(F.lit(1)).alias("stores"), F.sum("gain").alias("gain"), F.sum("after").alias("after"))
        .select("region", "sku_id", "category", "first_week", "last_week", "stores", "gain", "after", (F.col("gain") + F.col("after")).alias("net"))
    )


def resampled_mean_quantile(share: float, n: Column, mean: Column, deviation: Column, skewness: Column, kurtosis: Column) -> Column:
    """The ``share`` quantile of the mean of ``n`` draws with replacement from ``n`` values with these moments.

    The moments of that mean follow from those of the values, so its quantile
    comes from their Cornish-Fisher expansion: no draws, one mergeable
    aggregate, and the same result in any row order.
    """
    z = NormalDist().inv_cdf(share)
    skew, tails = skewness / F.sqrt(n), kurtosis / n
    shift = z + (z**2 - 1) / 6 * skew + (z**3 - 3 * z) / 24 * tails - (2 * z**3 - 5 * z) / 36 * skew * skew
    return mean + deviation / F.sqrt(n) * shift


def category_promo_interval(outcomes: DataFrame, band: float = UPLIFT_BAND, min_rows: int = BOOTSTRAP_MIN_ROWS) -> DataFrame:
    """Per region scope and category: promotions, their mean net gain with a 10-90% interval, and the share without gain.

    With fewer than ``min_rows`` promotions the interval is the mean plus or minus ``band`` of its size.
    """
    stats = with_region_scope(outcomes.select("region", "category", "net")).groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("promotions"),
        F.avg("net").alias("mean_net"),
        (100 * F.avg((F.col("net") < 0.005).cast("double"))).alias("ineffective_pct"),
        F.stddev_pop("net").alias("deviation"),
        F.skewness("net").alias("skewness"),
        F.kurtosis("net").alias("kurtosis"),
    )
    # Equal nets have no skewness or kurtosis.
    shape = [F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)) for c in ("skewness", "kurtosis")]

    def bound(share: float, sign: int) -> Column:
        few = F.col("mean_net") + sign * band * F.abs("mean_net")
        resampled = resampled_mean_quantile(share, F.col("promotions"), F.col("mean_net"), F.col("deviation"), *shape)
        return F.when(F.col("promotions") < min_rows, few).otherwise(resampled)

    return stats.select(
        "region", "category", "promotions", "mean_net", "ineffective_pct", bound(0.1, -1).alias("ci_low"), bound(0.9, 1).alias("ci_high")
    )


def spillover_rates(enriched: DataFrame, min_weeks: int = ELASTICITY_MIN_ROWS) -> DataFrame:
    """Per region scope and ordered pair of categories: how promoting the first moves unpromoted units of the second.

    ``rate`` is the slope of the weekly change in log units, relative to each
    store and SKU's usual units, on the weekly change in the promoted share of
    rows.  It and ``std_error`` are null under ``min_weeks`` weeks or without
    any variation.
    """
    unpromoted = F.col("promo_flag") == 0
    usual = enriched.filter(unpromoted).groupBy("store_id", "sku_id").agg(F.avg("qty").alias("usual"))
    weekly = (
        with_region_scope(enriched.select("region", "category", "store_id", "sku_id", "week_num", "promo_flag", "qty").join(usual, ["store_id", "sku_id"], "left"))
        .groupBy("region", "category", "week_num")
        .agg(
            F.avg((~unpromoted).cast("double")).alias("share"),
            F.sum(F.when(unpromoted, F.col("qty"))).alias("units"),
            F.sum(F.when(unpromoted, F.col("usual"))).alias("expected"),
        )
    )
    order = Window.partitionBy("region", "category").orderBy("week_num")
    level = F.when((F.col("units") > 0) & (F.col("expected") > 0), F.ln(F.col("units") / F.col("expected")))
    follows = F.lag("week_num").over(order) == F.col("week_num") - 1
    changes = weekly.withColumn("level", level).select(
        "region",
        "category",
        "week_num",
        F.when(follows, F.col("share") - F.lag("share").over(order)).alias("x"),
        F.when(follows, F.col("level") - F.lag("level").over(order)).alias("y"),
    )
    # A few rows per category and week; every pair of categories meets within its scope and week.
    causes = changes.filter("x is not null").select("region", "week_num", F.col("category").alias("promoted_category"), "x")
    pairs = causes.join(changes.filter("y is not null").drop("x"), ["region", "week_num"])
    fit = pairs.groupBy("region", "promoted_category", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    known = (F.col("n") >= min_weeks) & F.col("varies")
    residual = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    return fit.select(
        "region",
        "promoted_category",
        "category",
        "n",
        F.when(known, F.col("slope")).alias("rate"),
        F.when(known, F.sqrt(residual / (F.col("n") - 2) / F.col("sxx"))).alias("std_error"),
    )


# Reference SQL (DuckDB); baselines are looked up promotion by promotion.
PROMO_OUTCOMES_CTE_SQL = """,
costed AS (SELECT * FROM enriched WHERE cogs IS NOT NULL),
promo_weeks AS (SELECT DISTINCT region, sku_id, category, week_num FROM costed WHERE promo_flag = 1),
runs AS (
  SELECT region, sku_id, category, min(week_num) AS first_week, max(week_num) AS last_week
  FROM (SELECT *, week_num - row_number() OVER (PARTITION BY region, sku_id ORDER BY week_num) AS run FROM promo_weeks)
  GROUP BY region, sku_id, category, run
),
usual AS (
  SELECT region, sku_id, first_week, store_id, avg(margin_raw) AS base
  FROM (
    SELECT r.region, r.sku_id, r.first_week, c.store_id, c.margin_raw,
      row_number() OVER (PARTITION BY c.store_id, r.sku_id, r.first_week ORDER BY c.week_num DESC) AS rn
    FROM runs r JOIN costed c ON c.region = r.region AND c.sku_id = r.sku_id AND c.week_num < r.first_week
    WHERE c.promo_flag = 0)
  WHERE rn <= 8 GROUP BY ALL
),
gains AS (
  SELECT r.region, r.sku_id, r.first_week, c.store_id, sum(c.margin_raw - u.base) AS gain
  FROM runs r JOIN usual u USING (region, sku_id, first_week)
  JOIN costed c ON c.store_id = u.store_id AND c.sku_id = r.sku_id AND c.week_num BETWEEN r.first_week AND r.last_week
  WHERE c.promo_flag = 1 GROUP BY ALL
),
outcomes AS (
  SELECT r.region, r.sku_id, r.category, r.first_week, r.last_week, count(*) AS stores, sum(g.gain) AS gain,
    sum(coalesce(c.margin_raw - u.base, 0)) AS after, sum(g.gain + coalesce(c.margin_raw - u.base, 0)) AS net
  FROM runs r JOIN gains g USING (region, sku_id, first_week) JOIN usual u USING (region, sku_id, first_week, store_id)
  LEFT JOIN costed c ON c.store_id = g.store_id AND c.sku_id = r.sku_id AND c.week_num = r.last_week + 1
  GROUP BY ALL
)
"""
PROMO_OUTCOMES_SQL = "WITH" + SALES_CTES_SQL + PROMO_OUTCOMES_CTE_SQL + "SELECT * FROM outcomes"

SPILLOVER_RATES_SQL = "WITH" + SALES_CTES_SQL + """,
usual AS (SELECT store_id, sku_id, avg(qty) AS m FROM enriched WHERE promo_flag = 0 GROUP BY ALL),
weekly AS (
  SELECT region, category, week_num, avg(promo_flag) AS p,
    CASE WHEN sum(qty) FILTER (WHERE promo_flag = 0) > 0 AND sum(m) FILTER (WHERE promo_flag = 0) > 0
         THEN sum(qty) FILTER (WHERE promo_flag = 0) / sum(m) FILTER (WHERE promo_flag = 0) END AS u
  FROM scoped LEFT JOIN usual USING (store_id, sku_id) GROUP BY ALL
),
steps AS (
  SELECT a.region, a.category AS promoted_category, b.category, a.p - a0.p AS x, ln(b.u / b0.u) AS y
  FROM weekly a JOIN weekly a0 ON a0.region = a.region AND a0.category = a.category AND a0.week_num = a.week_num - 1
  JOIN weekly b ON b.region = a.region AND b.week_num = a.week_num
  JOIN weekly b0 ON b0.region = a.region AND b0.category = b.category AND b0.week_num = a.week_num - 1
  WHERE b.u IS NOT NULL AND b0.u IS NOT NULL
)
SELECT region, promoted_category, category, count(*) AS n,
  CASE WHEN count(*) >= 12 AND min(x) < max(x) THEN regr_slope(y, x) END AS rate,
  CASE WHEN count(*) >= 12 AND min(x) < max(x)
       THEN sqrt((regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x)) / (count(*) - 2) / regr_sxx(y, x)) END AS std_error
FROM steps GROUP BY ALL
"""
