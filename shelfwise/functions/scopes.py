"""Region scopes.

Most reports answer for each region and for all regions together.  Instead of
running a job per region, rows are tagged with both scopes at once (one copy
per scope, made before the map-side partial aggregation) and grouped by the
scope label, so every scope is computed in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ALL_REGIONS


def region_scopes(region: Column) -> Column:
    """Array of the scopes a row belongs to: its own region and All Regions."""
    return F.array(region, F.lit(ALL_REGIONS))


def with_region_scope(df: DataFrame, region_col: str = "region") -> DataFrame:
    """One copy of every row per region scope; ``region`` holds the scope label."""
    return df.withColumn(region_col, F.explode(region_scopes(F.col(region_col))))


def scope_matches(scope_region: Column, row_region: Column) -> Column:
    """True when a row of ``row_region`` belongs to the scope ``scope_region``."""
    return (scope_region == F.lit(ALL_REGIONS)) | (scope_region == row_region)


def filter_scope(
    df: DataFrame,
    region: str | None = None,
    category: str | None = None,
    sku_id: str | None = None,
    week_id: str | None = None,
) -> DataFrame:
    """Equality filters for a single-scope view; ``None`` (or All Regions for the
    region) leaves that column unfiltered.  Filters on stored columns reach the
    parquet scan as pushed-down predicates."""
    conditions = []
    if region is not None and region != ALL_REGIONS:
        conditions.append(F.col("region") == region)
    for col, value in (("category", category), ("sku_id", sku_id), ("week_id", week_id)):
        if value is not None:
            conditions.append(F.col(col) == value)
    for cond in conditions:
        df = df.filter(cond)
    return df
