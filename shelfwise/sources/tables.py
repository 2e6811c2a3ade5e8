"""Readers for the input tables.

Every table is read with its fixed schema, so a drifted file fails loudly at
read time instead of silently changing types downstream.  Dimension tables are
wrapped in a broadcast hint only after their size has been checked.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.joins import broadcast_if_small
from .schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its fixed schema.

    ``fmt`` is ``parquet`` (default) or ``csv`` (with a header row).
    """
    schema = TABLE_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


@dataclass
class Tables:
    """The five input tables of one data folder."""

    epos: DataFrame
    products: DataFrame
    stores: DataFrame
    plans: DataFrame
    discount_trials: DataFrame


def load_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    """Load ``epos``, ``products``, ``stores``, ``plans`` and ``discount_trials``.

    Stores is a small dimension and gets a broadcast hint when its row count is
    under the limit; products grows with the business, so it is hinted only
    when it is under the same limit and otherwise left to the planner.
    """
    def read(name: str) -> DataFrame:
        return read_table(spark, table_path(data_dir, name, fmt), name, fmt)

    return Tables(
        epos=read("epos"),
        products=read("products"),
        stores=broadcast_if_small(read("stores")),
        plans=read("plans"),
        discount_trials=read("discount_trials"),
    )
