"""rank_within equals a plain per-scope window, also with one hot scope and heavy ties."""

import random

from pyspark.sql import functions as F

from shelfwise.functions.ranking import rank_within


def test_rank_within_matches_window_with_skew(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        scope = "hot" if i % 10 else f"s{i % 3}"
        value = 0.0 if rng.random() < 0.6 else float(rng.randint(-5, 5))
        rows.append((scope, f"k{i:05d}", value))
    df = spark.createDataFrame(rows, "scope string, sku string, v double").repartition(5)
    order = [F.col("v").desc(), F.col("sku").asc()]
    got = rank_within(df, ["scope"], order, sum_col="v", running_col="run").toPandas()
    pdf = df.toPandas().sort_values(["scope", "v", "sku"], ascending=[True, False, True])
    pdf["want_rank"] = pdf.groupby("scope").cumcount() + 1
    pdf["want_run"] = pdf.groupby("scope")["v"].cumsum()
    merged = got.merge(pdf, on=["scope", "sku", "v"])
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["want_rank"]).all()
    assert ((merged["run"] - merged["want_run"]).abs() < 1e-9).all()


def test_ranks_have_no_gaps_in_a_large_hot_scope(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = spark.range(1_000_000).selectExpr(
            "CASE WHEN id % 10 < 7 THEN 'hot' ELSE concat('s', id % 3) END AS scope",
            "id",
            "xxhash64(id) % 50 AS v",
            "repeat('x', 20) AS extra",
        )
        ranked = rank_within(rows, ["scope"], [F.col("v").desc(), F.col("id")])
        found = ranked.groupBy("scope").agg(
            F.count("extra").alias("n"), F.countDistinct("rank").alias("ranks"), F.min("rank").alias("low"), F.max("rank").alias("high")
        )
        assert all(r["n"] == r["ranks"] == r["high"] and r["low"] == 1 for r in found.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
