"""SHA-256 of joined sequences that may be too long for one row or one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def joined_sha256(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """key and sha256: the lowercase digest of each key's texts, joined in ``order``.

    A digest has to see its bytes in order, so one task reads a key's sorted
    pieces; it holds one batch of them at a time.  ``key`` is a string without
    nulls, and so is ``text``.
    """
    ordered = pieces.select(F.col(key).alias("key"), F.col(order).alias("order"), F.col(text).alias("text"))
    ordered = ordered.repartition("key").sortWithinPartitions("key", "order").select("key", "text")
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch["key"].to_pylist(), batch["text"]):
                if name != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(joint)
                state.update(piece.as_buffer())
            yield _pairs(done)
        if state is not None:
            yield _pairs([(current, state.hexdigest())])

    return ordered.mapInArrow(digest, "key string, sha256 string").withColumnRenamed("key", key)


def _pairs(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string())], ["key", "sha256"]
    )
