"""Connected groups, and exact comparison inside groups of any size.

Both near-duplicate operations first gather candidates into groups and then
compare the members of each group with one another.  A large group is split
into chunks, and every pair of chunks is one piece of work; small groups are
packed together.  A piece returns a few numbers per member, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members, and units of size, in one chunk of a group, about.
CHUNK_MEMBERS = 512
CHUNK_SIZE = 1_500_000


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected position for each of ``n`` positions, given links a[i] - b[i]."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_components(members: DataFrame) -> DataFrame:
    """Each id's component: the smallest id that it reaches through shared sets.

    ``members`` holds set and id, one row per membership.  Each round spreads
    the smallest label through every set and then through every id, until
    nothing changes; the state of each round is checkpointed.
    """
    state = members.select("set", "id", F.col("id").alias("component")).checkpoint()
    while True:
        by_set = state.groupBy("set").agg(F.min("component").alias("low"))
        by_id = state.join(by_set, "set").groupBy("id").agg(F.min("low").alias("low"))
        state = (
            state.join(by_id, "id")
            .select("set", "id", F.col("low").alias("component"), (F.col("low") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        if state.filter("moved").isEmpty():
            return state.select("id", "component").distinct()


def compare_in_groups(
    members: DataFrame, compare: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame], schema: str
) -> DataFrame:
    """Run ``compare`` so that every two members of a group meet exactly once.

    ``members`` holds group, id and size (a measure of the member's data) beside
    what ``compare`` needs.  ``compare`` gets the rows of one piece of a group
    and the positions of its two sides; the sides are the same for a chunk with
    itself, and then each pair inside it is meant.
    """
    totals = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
    chunks = F.greatest(F.ceil(F.col("n") / CHUNK_MEMBERS), F.ceil(F.col("total") / CHUNK_SIZE))
    load = F.greatest(F.col("n") / CHUNK_MEMBERS, F.col("total") / CHUNK_SIZE)
    sized = totals.filter("n > 1").select("group", F.greatest(chunks, F.lit(1)).alias("chunks"), load.alias("load")).checkpoint()
    packs = int(sized.filter("chunks = 1").agg(F.coalesce(F.sum("load"), F.lit(0.0))).first()[0]) + 1
    own = F.pmod(F.xxhash64("id", F.lit(5)), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    pack = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).otherwise(F.xxhash64("group"))
    dealt = (
        members.join(sized.drop("load"), "group")
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("pack", pack)
    )

    def piece(rows: pd.DataFrame) -> pd.DataFrame:
        results = []
        for _, part in rows.groupby("group", sort=False):
            part = part.reset_index(drop=True)
            own = part["own"].to_numpy()
            if part["low"].iloc[0] == part["high"].iloc[0]:
                sides = (np.arange(len(part)),) * 2
            else:
                sides = np.flatnonzero(own == part["low"]), np.flatnonzero(own == part["high"])
            if len(sides[0]) and len(sides[1]):
                results.append(compare(part, *sides))
        return pd.concat(results) if results else pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})

    return dealt.groupBy("pack", "chunks", "low", "high").applyInPandas(piece, schema)
