"""Discount learning: arm priors, running arm values, epsilon-greedy choices.

Arms are discount depths.  Priors come from the elasticity model; observed
trial rewards update them.  Pseudo-random choices are md5 draws of a text key
(``functions.hashing``), so a replay is identical on every run and cluster.

The weekly replay is sequential by nature (each week's choice depends on the
values updated by earlier weeks), so it runs as a grouped pandas function per
scope.  Its input per scope is already reduced by Spark to one row per arm
and week (mean reward) plus the week's draws, i.e. arms x weeks rows, whatever
the number of trials.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (
    DISCOUNT_ARMS,
    EPSILON,
    LEARNING_SEED,
    LEARNING_WEEKS,
    PRIOR_TOP_SKUS,
)
from ..functions.hashing import md5_uniform
from ..functions.scopes import with_region_scope
from .pricing import curve_margin
from .uplift import PROXY_BASE_SQL, SCOPE, top_uplift


def arms_array(arms: tuple[float, ...] = DISCOUNT_ARMS):
    return F.array(*[F.struct(F.lit(i + 1).alias("arm_no"), F.lit(d).alias("discount")) for i, d in enumerate(arms)])


def arm_priors(
    uplift: DataFrame,
    baseline_all: DataFrame,
    elasticity: DataFrame,
    top: int = PRIOR_TOP_SKUS,
    arms: tuple[float, ...] = DISCOUNT_ARMS,
) -> DataFrame:
    """Per scope and arm: mean predicted gain over the scope's ``top`` SKUs of highest uplift.

    gain = max(0, margin at the arm's discount - margin at the regular price),
    with units from ``baseline_all`` and beta from ``elasticity`` in the
    scope's region.
    """
    picked = (
        top_uplift(uplift, top)
        .select(*SCOPE, "sku_id", "base_price", "cogs")
        .join(baseline_all.select("sku_id", "base_units"), "sku_id")
        .join(elasticity.select("region", "sku_id", "beta_used"), ["region", "sku_id"])
    )
    with_arms = picked.withColumn("_a", F.explode(arms_array(arms)))
    bp, cogs, u, beta, d = (F.col(c) for c in ("base_price", "cogs", "base_units", "beta_used", "_a.discount"))
    gain = F.greatest(F.lit(0.0), curve_margin(bp, cogs, u, beta, d) - (bp - cogs) * u)
    return (
        with_arms.withColumn("_gain", gain)
        .groupBy(*SCOPE, F.col("_a.discount").alias("discount"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("skus"), F.avg("_gain").alias("prior"))
    )


def scoped_trials(trials: DataFrame) -> DataFrame:
    """Distinct trials with a reward, tagged with their region scope and All Regions."""
    return with_region_scope(trials.distinct().filter(F.col("reward").isNotNull()))


def arm_values(priors: DataFrame, trials: DataFrame, weeks: int = LEARNING_WEEKS) -> DataFrame:
    """Per scope, arm and week 1..``weeks``: trials so far ``n`` and value Q = (prior + sum) / (1 + n)."""
    weekly = (
        scoped_trials(trials)
        .groupBy(*SCOPE, "discount", "week")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("reward").alias("_s"))
    )
    grid = priors.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    filled = grid.join(weekly, [*SCOPE, "discount", "week"], "left")
    running = Window.partitionBy(*SCOPE, "discount").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    n = F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("bigint")
    s = F.coalesce(F.sum("_s").over(running), F.lit(0.0))
    return filled.select(
        *SCOPE,
        "discount",
        F.col("week").cast("int").alias("week"),
        n.alias("n"),
        ((F.col("prior") + s) / (n + 1)).alias("q"),
    )


def best_arm(values: DataFrame, week: int = LEARNING_WEEKS) -> DataFrame:
    """Per scope: the discount of highest Q at ``week``, smaller discount on ties."""
    order = Window.partitionBy(*SCOPE).orderBy(F.col("q").desc(), F.col("discount").asc())
    return (
        values.filter(F.col("week") == week)
        .withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .select(*SCOPE, F.col("discount").alias("greedy_discount"))
    )


def choose_arm(explore_draw, arm_draw, greedy_discount, epsilon: float = EPSILON, arms: tuple[float, ...] = DISCOUNT_ARMS):
    """Epsilon-greedy pick: a uniformly drawn arm with probability epsilon, else the greedy one."""
    arm_list = F.array(*[F.lit(d) for d in arms])
    explored = explore_draw < epsilon
    index = (F.floor(arm_draw * len(arms)) + 1).cast("int")
    return explored, F.when(explored, F.element_at(arm_list, index)).otherwise(greedy_discount)


def assign_arms(
    values: DataFrame,
    stores: DataFrame,
    epsilon: float = EPSILON,
    seed: int = LEARNING_SEED,
    week: int = LEARNING_WEEKS,
) -> DataFrame:
    """Per store and category of the store's region: an epsilon-greedy arm from the final values."""
    greedy = best_arm(values, week)
    rows = stores.select("store_id", "region").join(greedy, "region")
    key = F.concat_ws(":", F.lit(str(seed)), F.col("store_id"), F.col("category"))
    explored, discount = choose_arm(
        md5_uniform(F.concat(key, F.lit(":explore"))),
        md5_uniform(F.concat(key, F.lit(":arm"))),
        F.col("greedy_discount"),
        epsilon,
    )
    return rows.select("store_id", "category", "region", discount.alias("discount"), explored.alias("explored"))


def arm_share(assignments: DataFrame) -> DataFrame:
    """Per region, category and chosen discount: assignments and their share of the scope."""
    counts = assignments.groupBy("region", "category", "discount").agg(
        F.count(F.lit(1)).cast("bigint").alias("assignments")
    )
    total = F.sum("assignments").over(Window.partitionBy("region", "category"))
    label = F.format_string("%d%%", F.round(F.col("discount") * 100).cast("int"))
    return counts.select(
        "region", "category", "discount", label.alias("label"), "assignments", (F.col("assignments") / total).alias("share")
    )


REPLAY_SCHEMA = "region string, category string, week int, discount double, explored boolean, reward double, q double"


def _replay_scope(pdf: pd.DataFrame, arms: tuple[float, ...], epsilon: float) -> pd.DataFrame:
    """Sequential epsilon-greedy replay of one scope (arms x weeks rows in, weeks rows out)."""
    priors = pdf.drop_duplicates("discount").set_index("discount")["prior"].to_dict()
    q = {d: float(priors.get(d, 0.0)) for d in arms}
    n = {d: 1 for d in arms}
    rewards = {(r.week, r.discount): r.reward for r in pdf.itertuples() if pd.notna(r.reward)}
    out = []
    by_week = pdf.drop_duplicates("week").sort_values("week")
    for r in by_week.itertuples():
        explored = r.explore_draw < epsilon
        if explored:
            d = arms[int(r.arm_draw * len(arms))]
        else:
            d = max(arms, key=lambda a: (q[a], -a))
        reward = rewards.get((r.week, d))
        if reward is not None:
            n[d] += 1
            q[d] += (reward - q[d]) / n[d]
        out.append((pdf["region"].iloc[0], pdf["category"].iloc[0], int(r.week), d, bool(explored), reward, q[d]))
    return pd.DataFrame(out, columns=["region", "category", "week", "discount", "explored", "reward", "q"])


def bandit_replay(
    priors: DataFrame,
    trials: DataFrame,
    weeks: int = LEARNING_WEEKS,
    epsilon: float = EPSILON,
    seed: int = LEARNING_SEED,
    arms: tuple[float, ...] = DISCOUNT_ARMS,
) -> DataFrame:
    """Replay weekly epsilon-greedy choices per scope against observed mean trial rewards."""
    mean_reward = (
        scoped_trials(trials).groupBy(*SCOPE, "discount", "week").agg(F.avg("reward").alias("reward"))
    )
    key = F.concat_ws(":", F.lit(str(seed)), F.col("region"), F.col("category"), F.col("week").cast("string"))
    grid = (
        priors.select(*SCOPE, "discount", "prior")
        .withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .join(mean_reward, [*SCOPE, "discount", "week"], "left")
        .withColumn("explore_draw", md5_uniform(key))
        .withColumn("arm_draw", md5_uniform(F.concat(key, F.lit(":arm"))))
    )
    return grid.groupBy(*SCOPE).applyInPandas(lambda pdf: _replay_scope(pdf, arms, epsilon), REPLAY_SCHEMA)


# Reference SQL (DuckDB) of the learning tables over the proxy uplift.
_LEARNING_CTE_SQL = """,
fit_all AS (
  SELECT region, sku_id,
    count(*) FILTER (WHERE qty > 0 AND price > 0) AS n,
    regr_slope(CASE WHEN qty > 0 AND price > 0 THEN ln(qty) END, CASE WHEN qty > 0 AND price > 0 THEN ln(price) END) AS slope,
    min(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmin,
    max(CASE WHEN qty > 0 AND price > 0 THEN price END) AS pmax
  FROM scoped GROUP BY ALL
),
beta_used AS (SELECT region, sku_id, coalesce(CASE WHEN n >= 12 AND pmin < pmax THEN slope END, -1.2) AS beta FROM fit_all),
units_all AS (SELECT sku_id, greatest(avg(qty), 1.0) AS u FROM clean GROUP BY sku_id),
top10 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY region, category ORDER BY pred_incremental_margin DESC, sku_id ASC) AS rn
    FROM proxy) WHERE rn <= 10
),
priors AS (
  SELECT t.region, t.category, a.d AS discount, count(*) AS skus,
    avg(greatest(0, (t.base_price * (1 - a.d) - t.cogs) * u.u * pow(1 - a.d, b.beta) - (t.base_price - t.cogs) * u.u)) AS prior
  FROM top10 t JOIN units_all u USING (sku_id) JOIN beta_used b USING (region, sku_id),
    (VALUES (0.10), (0.15), (0.20)) a(d)
  GROUP BY ALL
),
trials AS (
  SELECT DISTINCT * FROM discount_trials WHERE reward IS NOT NULL
),
scoped_trials AS (
  SELECT region, category, week, discount, reward FROM trials
  UNION ALL SELECT 'All Regions', category, week, discount, reward FROM trials
),
arm_values AS (
  SELECT p.region, p.category, p.discount, CAST(w.week AS INTEGER) AS week,
    count(t.reward) AS n, (p.prior + coalesce(sum(t.reward), 0)) / (1 + count(t.reward)) AS q
  FROM priors p, range(1, 13) w(week)
  LEFT JOIN scoped_trials t ON t.region = p.region AND t.category = p.category AND t.discount = p.discount AND t.week <= w.week
  GROUP BY p.region, p.category, p.discount, p.prior, w.week
),
greedy AS (
  SELECT region, category, discount AS greedy FROM (
    SELECT *, row_number() OVER (PARTITION BY region, category ORDER BY q DESC, discount ASC) AS rn
    FROM arm_values WHERE week = 12) WHERE rn = 1
),
assign AS (
  SELECT s.store_id, g.category, s.region,
    CAST(('0x' || substr(md5('42:' || s.store_id || ':' || g.category || ':explore'), 1, 8)) AS BIGINT) / 4294967296.0 AS e,
    CAST(('0x' || substr(md5('42:' || s.store_id || ':' || g.category || ':arm'), 1, 8)) AS BIGINT) / 4294967296.0 AS a,
    g.greedy
  FROM stores s JOIN greedy g ON g.region = s.region
),
assignments AS (
  SELECT store_id, category, region,
    CASE WHEN e < 0.15 THEN [0.10, 0.15, 0.20][CAST(floor(3 * a) AS INTEGER) + 1] ELSE greedy END AS discount,
    e < 0.15 AS explored
  FROM assign
)
"""

_LEARNING_SQL = PROXY_BASE_SQL + _LEARNING_CTE_SQL
ARM_PRIORS_SQL = _LEARNING_SQL + "SELECT * FROM priors"
ARM_VALUES_SQL = _LEARNING_SQL + "SELECT * FROM arm_values"
ASSIGN_ARMS_SQL = _LEARNING_SQL + "SELECT * FROM assignments"
ARM_SHARE_SQL = _LEARNING_SQL + """
SELECT region, category, discount, printf('%d%%', CAST(round(discount * 100) AS INTEGER)) AS label, count(*) AS assignments,
  count(*) / sum(count(*)) OVER (PARTITION BY region, category) AS share
FROM assignments GROUP BY region, category, discount
"""
