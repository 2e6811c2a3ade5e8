"""Jobs whose results follow from one another: approximations, leaflets, exports and the learning runs."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import exploration, learning_jobs, uplift_jobs
from shelfwise.session import fresh_path
from shelfwise.streaming import arms


def _same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_approximate_counts_are_close(spark, odd_dir):
    exact = exploration.kpi_summary(spark, odd_dir).first()
    found = exploration.kpi_summary_approx(spark, odd_dir).filter("region = 'All Regions'").first()
    assert abs(found["stores"] - exact["stores"]) <= 1 + 0.05 * exact["stores"]
    assert found["promo_rate"] == pytest.approx(exact["promo_rate"])


def test_scope_report_indexes_every_view(spark, small_dir):
    report = exploration.eda_scope_report(spark, small_dir)
    skus = exploration.gross_margin_histogram(spark, small_dir).groupBy("region", "category").agg(F.sum("skus").cast("double").alias("headline"))
    assert report.select("view").distinct().count() == 4
    assert _same(report.filter("view = 'gross_margin_histogram'").select("region", "category", "headline"), skus)


def test_exported_recommendations_are_all_there_in_order(spark, small_dir):
    export = fresh_path(spark, "recommendations")
    ranked = uplift_jobs.recommendations_export(spark, small_dir, export)
    exported = spark.read.option("header", True).option("inferSchema", True).csv(export)
    assert exported.columns == ranked.columns
    assert [tuple(r) for r in exported.select("region", "category", "rank").collect()] == sorted(
        tuple(r) for r in ranked.select("region", "category", "rank").collect()
    )


def test_run_history_matches_top_capture(spark, small_dir):
    history = uplift_jobs.run_history(spark, small_dir)
    top = uplift_jobs.top_capture(spark, small_dir).select("region", "category", F.round("total_pos_uplift", 6), F.round("capture_pct", 6)).distinct()
    assert _same(history.select("region", "category", F.round("total_pos_uplift", 6), F.round("top10_capture_pct", 6)), top)


def test_learning_lab_follows_its_parts(spark, small_dir):
    lab = learning_jobs.learning_lab(spark, small_dir)
    last = learning_jobs.bandit_replay(spark, small_dir).filter("week = 12")
    scopes = ["region", "category"]
    assert _same(lab.select(*scopes, "replay_discount"), last.select(*scopes, "discount"))
    stores = lab.filter("region != 'All Regions'").groupBy("category").agg(F.sum("stores_assigned").alias("n"))
    assert stores.select("n").distinct().count() == 1


def test_streamed_arm_values_equal_the_batch_ones(spark, odd_dir, tmp_path):
    trials = pq.read_table(os.path.join(odd_dir, "discount_trials.parquet"))
    folder, totals, checkpoint = str(tmp_path), fresh_path(spark, "totals"), fresh_path(spark, "checkpoint")
    for i, start in enumerate(range(0, len(trials), len(trials) // 4 + 1)):
        # Every file repeats some outcomes of the one before, and the stream is restarted for each.
        pq.write_table(trials.slice(max(0, start - 20), len(trials) // 4 + 21), tmp_path / f"trials-{i}.parquet")
        arms.start_arm_stream(spark, folder, totals, checkpoint, files_per_batch=1).awaitTermination()
    written = spark.read.schema(f"{arms.TOTALS_SCHEMA}, batch_id int").parquet(totals)
    got = arms.current_arm_values(written, learning_jobs.arm_priors(spark, odd_dir))
    batch = learning_jobs.arm_values(spark, odd_dir).filter("week = 12")
    key = ["region", "category", "discount", "n", F.round("q", 6)]
    assert _same(got.select(key), batch.select(key))
    assert got.filter("best").count() == got.select("region", "category").distinct().count()
