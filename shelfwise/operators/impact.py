"""Impact measurement on weekly series (interrupted time series).

A series is one region scope, category and metric of ``weekly_series``.  Its
windows are partitioned by the series key, so each window partition holds one
series (as many rows as weeks), however large the sales table is.  Lags use
range frames on ``week_num`` so a missing week is treated as missing, not as
the previous row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SEASON_LENGTH
from .enrich import SALES_CTES_SQL, WEEKLY_SERIES_CTE_SQL

SERIES = ["region", "category", "metric"]


def _lag_weeks(value: str, weeks: int) -> Column:
    """Value of the same series ``weeks`` weeks earlier, NULL when that week is absent."""
    w = Window.partitionBy(*SERIES).orderBy("week_num").rangeBetween(-weeks, -weeks)
    return F.first(value).over(w)


def naive_counterfactual(
    series: DataFrame, season: int = SEASON_LENGTH, intervention_week: int | None = None
) -> DataFrame:
    """Counterfactual = value a season earlier, else the mean of the whole series.

    With ``intervention_week`` the fallback mean uses only the weeks before it,
    so the counterfactual does not absorb the effect being measured.
    """
    before = F.col("value") if intervention_week is None else F.when(F.col("week_num") < intervention_week, F.col("value"))
    mean = F.avg(before).over(Window.partitionBy(*SERIES))
    return series.select(
        *SERIES,
        "week_num",
        F.col("value").alias("actual"),
        F.coalesce(_lag_weeks("value", season), mean).alias("counterfactual"),
    )


def seasonal_counterfactual(series: DataFrame, season: int = SEASON_LENGTH) -> DataFrame:
    """Seasonally and trend-differenced AR(1) one-step counterfactual.

    z[t] = y[t] - y[t-1] - y[t-s] + y[t-s-1]; phi is the least-squares AR
    coefficient of z on its previous value; the counterfactual is
    y[t] - z[t] + phi * z[t-1], and the naive one where that is undefined.
    """
    naive = naive_counterfactual(series, season)
    z = (
        F.col("actual")
        - _lag_weeks("actual", 1)
        - _lag_weeks("actual", season)
        + _lag_weeks("actual", season + 1)
    )
    with_z = naive.withColumn("z", z)
    with_prev = with_z.withColumn("z_prev", _lag_weeks("z", 1))
    both = F.col("z").isNotNull() & F.col("z_prev").isNotNull()
    per_series = Window.partitionBy(*SERIES)
    num = F.sum(F.when(both, F.col("z") * F.col("z_prev"))).over(per_series)
    den = F.sum(F.when(both, F.col("z_prev") * F.col("z_prev"))).over(per_series)
    phi = F.when(den != 0, num / den)
    with_phi = with_prev.withColumn("phi", phi)
    ar = F.col("actual") - F.col("z") + F.col("phi") * F.col("z_prev")
    return with_phi.select(
        *SERIES, "week_num", "actual", F.coalesce(ar, F.col("counterfactual")).alias("counterfactual")
    )


def impact_summary(counterfactual: DataFrame, intervention_week: int | None = None) -> DataFrame:
    """Per series: total and peak weekly incremental and the share (%) of positive weeks.

    With ``intervention_week`` only the weeks from it on are summarised.
    """
    inc = F.col("actual") - F.col("counterfactual")
    if intervention_week is not None:
        counterfactual = counterfactual.filter(F.col("week_num") >= intervention_week)
    return counterfactual.groupBy(*SERIES).agg(
        F.sum(inc).alias("total_incremental"),
        F.max(inc).alias("peak_incremental"),
        (F.avg((inc > 0).cast("double")) * 100).alias("pct_positive"),
    )


def impact_measurement(counterfactual: DataFrame) -> DataFrame:
    """Weekly actual, counterfactual and incremental with the series totals on each row."""
    summary = impact_summary(counterfactual)
    return (
        counterfactual.withColumn("incremental", F.col("actual") - F.col("counterfactual"))
        .join(summary, SERIES)
        .select(
            *SERIES,
            "week_num",
            "actual",
            "counterfactual",
            "incremental",
            "total_incremental",
            "peak_incremental",
            "pct_positive",
        )
    )


# Reference SQL (DuckDB) of the impact reports; builds on ``enrich.WEEKLY_SERIES_CTE_SQL``.
_SERIES_CTE_SQL = """,
naive AS (
  SELECT s.region, s.category, s.metric, s.week_num, s.value AS actual,
    coalesce(p.value, avg(s.value) OVER (PARTITION BY s.region, s.category, s.metric)) AS counterfactual
  FROM series s LEFT JOIN series p ON p.region = s.region AND p.category = s.category AND p.metric = s.metric
    AND p.week_num = s.week_num - 52
),
summary AS (
  SELECT region, category, metric, sum(actual - counterfactual) AS total_incremental,
    max(actual - counterfactual) AS peak_incremental,
    100 * avg(CASE WHEN actual - counterfactual > 0 THEN 1.0 ELSE 0.0 END) AS pct_positive
  FROM naive GROUP BY ALL
)
"""
_SERIES_PREFIX_SQL = "WITH" + SALES_CTES_SQL + WEEKLY_SERIES_CTE_SQL

NAIVE_COUNTERFACTUAL_SQL = _SERIES_PREFIX_SQL + _SERIES_CTE_SQL + "SELECT * FROM naive"
IMPACT_SUMMARY_SQL = _SERIES_PREFIX_SQL + _SERIES_CTE_SQL + "SELECT * FROM summary"
IMPACT_MEASUREMENT_SQL = _SERIES_PREFIX_SQL + _SERIES_CTE_SQL + """
SELECT n.*, n.actual - n.counterfactual AS incremental, s.total_incremental, s.peak_incremental, s.pct_positive
FROM naive n JOIN summary s USING (region, category, metric)
"""
SEASONAL_COUNTERFACTUAL_SQL = _SERIES_PREFIX_SQL + _SERIES_CTE_SQL + """,
z AS (
  SELECT n.*, n.actual - l1.value - l52.value + l53.value AS z
  FROM naive n
  LEFT JOIN series l1 ON l1.region = n.region AND l1.category = n.category AND l1.metric = n.metric AND l1.week_num = n.week_num - 1
  LEFT JOIN series l52 ON l52.region = n.region AND l52.category = n.category AND l52.metric = n.metric AND l52.week_num = n.week_num - 52
  LEFT JOIN series l53 ON l53.region = n.region AND l53.category = n.category AND l53.metric = n.metric AND l53.week_num = n.week_num - 53
),
zz AS (
  SELECT a.*, b.z AS z_prev FROM z a LEFT JOIN z b
    ON a.region = b.region AND a.category = b.category AND a.metric = b.metric AND b.week_num = a.week_num - 1
),
phi AS (
  SELECT region, category, metric,
    CASE WHEN sum(CASE WHEN z IS NOT NULL AND z_prev IS NOT NULL THEN z_prev * z_prev END) <> 0
         THEN sum(CASE WHEN z IS NOT NULL AND z_prev IS NOT NULL THEN z * z_prev END)
              / sum(CASE WHEN z IS NOT NULL AND z_prev IS NOT NULL THEN z_prev * z_prev END) END AS phi
  FROM zz GROUP BY ALL
)
SELECT zz.region, zz.category, zz.metric, zz.week_num, zz.actual,
  coalesce(zz.actual - zz.z + phi.phi * zz.z_prev, zz.counterfactual) AS counterfactual
FROM zz JOIN phi USING (region, category, metric)
"""
