"""Exact ranks and running sums within large groups, without one task per group.

A plain ``row_number().over(Window.partitionBy(scope).orderBy(...))`` sorts a
whole scope in one task.  Here rows are range-partitioned on (scope, order
key) instead: Spark samples the key, so even a scope holding most rows, or a
value shared by many rows, is split over many tasks (the order key ends with
a unique column).  Each range partition numbers its own rows; a small table of
per-partition counts and sums gives every partition its offset within the
scope, and rank = offset + local number.

The ranged rows are stored, with their partition number, in the shared
checkpoint folder before anything is counted.  Range bounds come from a sample,
so a second evaluation could draw other bounds; numbers and offsets must both
come from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    scope: list[str],
    order: list[Column],
    sum_col: str | None = None,
    rank_col: str = "rank",
    running_col: str = "running_sum",
) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... within each scope in ``order``) and, with
    ``sum_col``, ``running_col``: the sum of ``sum_col`` over ranks up to this one.

    ``order`` must be a total order within a scope (end it with a unique key).
    """
    ranged = (
        df.repartitionByRange(*[F.col(c) for c in scope], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local_w = Window.partitionBy(*scope, "_part").orderBy(*order)
    stat_aggs = [F.count(F.lit(1)).alias("_n")]
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    if sum_col:
        local = local.withColumn(
            "_lsum", F.sum(sum_col).over(local_w.rowsBetween(Window.unboundedPreceding, 0))
        )
        stat_aggs.append(F.sum(sum_col).alias("_s"))
    stats = ranged.groupBy(*scope, "_part").agg(*stat_aggs)
    before = Window.partitionBy(*scope).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    if sum_col:
        offset_cols.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off_s"))
    keys = [*scope, "_part"]
    offsets = stats.select(*[F.col(c).alias(f"_key_{c}") for c in keys], *offset_cols)
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys]
    out = local.join(offsets, same).withColumn(rank_col, F.col("_off_n") + F.col("_local"))
    if sum_col:
        out = out.withColumn(running_col, F.col("_off_s") + F.col("_lsum"))
    return out.drop("_local", "_lsum", "_off_n", "_off_s", "_part", *[f"_key_{c}" for c in keys])
