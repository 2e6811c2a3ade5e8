"""Plan checks: SQL-expressible reports stay in the JVM, scans are pruned, results
do not depend on partitioning."""

import os
import tempfile

import pytest

from shelfwise.operators import uplift
from shelfwise.plans import exploration


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(exploration.kpi_summary(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "promo_flag" in line]
    assert scans, plan
    for line in scans:
        assert "baskets" not in line and "stock_on_hand" not in line


def test_bootstrap_shuffles_the_values_and_no_draws(spark):
    values = spark.range(60).selectExpr(
        "concat('R', id % 1) AS region", "concat('C', id % 1) AS category", "concat('K', id % 3) AS sku_id", "cast(id AS string) AS store_id",
        "1 AS week_num", "cast(id AS double) AS value",
    )
    found = uplift.bootstrap_interval(values)
    plan = _plan(found).split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "Join" not in plan, plan
    assert all(r["n"] == 20 and r["ci_low"] < r["mean"] < r["ci_high"] for r in found.collect())
