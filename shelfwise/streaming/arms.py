"""Discount-arm values kept current while trial outcomes stream in.

Spark keeps two states between batches: the outcomes already counted, so that a
repeated delivery changes nothing, and each arm's number and sum of rewards.
Outcomes may come late and in any order.  The first state grows by one id per
trial, since there is no age after which a repeat could be ruled out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import LEARNING_WEEKS
from ..functions.scopes import with_region_scope
from ..sources.schemas import TRIALS_SCHEMA

ARM = ["region", "category", "discount"]
TOTALS_SCHEMA = "region string, category string, discount double, n long, total double"


def start_arm_stream(
    spark: SparkSession,
    source: str,
    totals_path: str,
    checkpoint: str,
    weeks: int = LEARNING_WEEKS,
    files_per_batch: int = 100,
    available_now: bool = True,
    file_pattern: str = "*",
) -> StreamingQuery:
    """Count the outcomes of test weeks 1 to ``weeks`` per arm and scope, as they arrive in the folder ``source``.

    Each batch writes the totals so far to a folder of its own below
    ``totals_path``; a restart with the same ``checkpoint`` goes on from there.
    """
    reader = spark.readStream.schema(TRIALS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    trials = reader.option("pathGlobFilter", file_pattern).parquet(source)
    known = trials.filter(F.col("reward").isNotNull() & F.col("week").between(1, weeks)).dropDuplicates(["trial_id"])
    totals = with_region_scope(known.select(*ARM, "reward")).groupBy(*ARM).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reward").alias("total")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(totals_path, f"batch_id={batch_id}"))

    writer = totals.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_arm_values(totals: DataFrame, priors: DataFrame) -> DataFrame:
    """Per scope and arm: outcomes n, value q with the prior as one more outcome, and whether it is the scope's best.

    ``totals`` holds what the stream wrote; its latest batch counts.
    """
    latest = totals.select(F.max("batch_id")).scalar()
    values = priors.join(totals.filter(F.col("batch_id") == latest), ARM, "left").select(
        *ARM,
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        ((F.col("prior") + F.coalesce("total", F.lit(0.0))) / (F.coalesce("n", F.lit(0)) + 1)).alias("q"),
    )
    order = Window.partitionBy("region", "category").orderBy(F.col("q").desc(), "discount")
    return values.withColumn("best", F.row_number().over(order) == 1)
