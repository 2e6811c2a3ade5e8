"""Exact deduplication by merging runs of text digests in rounds.

Every input partition starts with a run: its distinct text digests, each with
one retained row and the number of copies.  In each round, groups of
``RUNS_PER_MERGE`` neighbouring runs are aggregated into one, which again keeps
one entry per digest; a corpus of up to that many partitions takes one round.  A
text that fills a third of the corpus is therefore down to one entry per run
before anything moves, and to a fraction of that after each round; no task ever
gathers the rows of one text.

Copies are recognised by the SHA-256 and the length of the normalised text
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import whole_text

#: Runs that are merged into one in each round.
RUNS_PER_MERGE = 16

_DIGEST = ["digest", "n_bytes"]


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def merge_runs(runs: DataFrame, n_runs: int, largest: bool, runs_per_merge: int = RUNS_PER_MERGE) -> DataFrame:
    """One row per digest: ``keep_id`` (the largest or smallest id) and ``group_size``.

    ``runs`` holds digest, n_bytes, id and run (0 to ``n_runs`` - 1).
    """
    pick = F.max if largest else F.min
    level = runs.groupBy(*_DIGEST, "run").agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    while n_runs > 1:
        n_runs = -(-n_runs // runs_per_merge)
        run = F.floor(F.col("run") / runs_per_merge).alias("run")
        level = level.groupBy(*_DIGEST, run).agg(
            pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    return level.drop("run")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  ``keep`` says which id stays, "largest" or "smallest".  Columns:
    doc_id, keep_id, group_size, kept, text_sha256.  A row whose id is null is
    kept only if its whole group has no id; repeated rows with the id that
    stays are all kept, since nothing tells them apart.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    normal = ascii_lower(whole_text(text))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.unhex(F.sha2(normal, 256)).alias("digest"),
        F.octet_length(normal).alias("n_bytes"),
        F.spark_partition_id().alias("run"),
    ).checkpoint()
    n_runs = 1 + (rows.agg(F.max("run")).first()[0] or 0)
    groups = merge_runs(rows, n_runs, keep == "largest").checkpoint()
    return rows.join(groups, _DIGEST).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
