"""Discount learning jobs: priors, running values, replay, assignments and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LEARNING_WEEKS
from ..operators import learning, pricing
from ..session import fresh_path
from ..sources.sinks import write_table
from .context import SalesData
from .uplift_jobs import proxy_table


def _priors(d: SalesData) -> DataFrame:
    return learning.arm_priors(
        proxy_table(d), pricing.baseline_units_all(d.clean), pricing.price_elasticity(d.enriched)
    )


def arm_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _priors(SalesData(spark, data_dir))


def arm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return learning.arm_values(_priors(d), d.tables.discount_trials)


def assign_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return learning.assign_arms(learning.arm_values(_priors(d), d.tables.discount_trials), d.stores)


def arm_share(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    values = learning.arm_values(_priors(d), d.tables.discount_trials)
    return learning.arm_share(learning.assign_arms(values, d.stores))


def bandit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return learning.bandit_replay(_priors(d), d.tables.discount_trials)


def learning_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learning job: every output written once from one set of priors.

    Returns one row per region scope and category with the prior, final value
    and replayed pick of the greedy arm, and how the scope's stores were
    assigned (for region scopes).
    """
    d = SalesData(spark, data_dir)
    priors_path = fresh_path(spark, "arm_priors")
    write_table(_priors(d), priors_path)
    priors = spark.read.parquet(priors_path)
    trials = d.tables.discount_trials
    outputs = {
        "arm_values": learning.arm_values(priors, trials),
        "bandit_replay": learning.bandit_replay(priors, trials),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = fresh_path(spark, name)
        write_table(df, paths[name])
    values = spark.read.parquet(paths["arm_values"])
    replay = spark.read.parquet(paths["bandit_replay"])
    assignments = learning.assign_arms(values, d.stores)
    shares_path = fresh_path(spark, "arm_share")
    write_table(learning.arm_share(assignments), shares_path)
    shares = spark.read.parquet(shares_path)
    greedy = learning.best_arm(values)
    last_pick = replay.filter(F.col("week") == LEARNING_WEEKS).select(
        "region", "category", F.col("discount").alias("replay_discount"), F.col("q").alias("replay_q")
    )
    top_share = (
        shares.groupBy("region", "category")
        .agg(F.max(F.struct("share", "discount")).alias("_s"), F.sum("assignments").alias("stores_assigned"))
        .select("region", "category", F.col("_s.discount").alias("most_assigned_discount"), "stores_assigned")
    )
    return (
        greedy.join(last_pick, ["region", "category"], "left")
        .join(top_share, ["region", "category"], "left")
    )
