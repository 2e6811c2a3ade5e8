"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to a row of random hyperplane signs and sorts all
vectors by it, within their label.  Vectors with a small angle between them
share a long prefix in most passes and so stand close together; each vector is
compared with a bounded window of neighbours.  Where vectors of a label crowd
together, neighbours share long prefixes and a pair meets less often; this is
measured in the first passes, and such labels get as many more as they need.
Where even many passes would miss pairs, all vectors of the label are compared,
in chunks.  Pairs verified in any way join their vectors into components, and
the links of a component are then counted exactly among its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import null_safe_key
from .groups import compare_in_groups, connected_components, local_components

MIN_COSINE = 0.98
#: Neighbours on each side that a vector is compared with in a pass, at least.
WINDOW = 64
#: Share of the lone pairs right at the threshold that may stay unfound.
MISS = 1e-4
#: Signs in a hash.
SIGNS = 62
#: Multiples of the first passes that a label can get in all; one that needs more is compared in full.
MULTIPLES = (1, 1.5, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128)


def passes_needed(n: int, min_cosine: float = MIN_COSINE, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair among evenly spread vectors has met in a window, but for a share ``miss``.

    A pair meets when it shares so many leading signs that about ``window`` of
    the ``n`` vectors share them too.
    """
    same_sign = 1 - math.acos(min_cosine) / math.pi
    meet = same_sign ** max(1.0, math.log2(max(n, 2) / window) + 1)
    return max(4, math.ceil(math.log(miss) / math.log(1 - meet)))


def _unit(vectors: pa.Array) -> np.ndarray:
    x = np.array(vectors.to_pylist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(x: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs above the threshold among rows at most ``WINDOW`` (up to twice that) apart."""
    pairs = []
    for i in range(0, len(x), WINDOW):
        near = slice(i, i + 2 * WINDOW)
        close = x[i : i + WINDOW] @ x[near].T >= min_cosine
        a, b = np.nonzero(np.triu(close, 1))
        pairs.append((a + i, b + i))
    return tuple(np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2


def _log_miss(bits: np.ndarray, min_cosine: float) -> np.ndarray:
    """Logarithm of the chance that a pair at the threshold stays apart in a pass, for all but the last ``WINDOW`` rows.

    A vector's partner is in its window if it shares more leading signs than
    the vector at the window's end.  Where the whole window has one hash, sorting
    brings no partner nearer.
    """
    differ = bits[:-WINDOW] ^ bits[WINDOW:]
    shared = SIGNS - np.array([int(x).bit_length() for x in differ])
    same_sign = 1 - math.acos(min(1.0, min_cosine)) / math.pi
    return np.where(differ == 0, 0.0, np.log1p(-np.minimum(same_sign ** (shared + 1.0), 1 - 1e-9)))


def passes_by_label(measured: DataFrame, first: int, miss: float = MISS) -> DataFrame:
    """Labels that need more than the ``first`` passes, with their number of passes in all, null where none is enough.

    ``measured`` holds label, id, root (null without a link) and log_miss of
    each vector and pass.  Vectors that have links are no lone pairs any more.
    """
    vectors = measured.groupBy("label", "id").agg(F.avg("log_miss").alias("log_miss"), F.count("root").alias("links"))
    lost = [F.avg(F.exp(F.col("log_miss") * (first * m))).alias(f"lost_{i}") for i, m in enumerate(MULTIPLES)]
    enough = [F.when(F.col(f"lost_{i}") <= miss, math.ceil(first * m)) for i, m in enumerate(MULTIPLES)]
    alone = vectors.filter("links = 0 AND log_miss IS NOT NULL")
    passes = alone.groupBy("label").agg(*lost).select("label", F.coalesce(*enough).alias("passes"))
    return passes.filter(F.col("passes").isNull() | (F.col("passes") > first))


def compare_labels(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """root and id of the vectors that have links, from comparing all vectors of each label."""

    def link(part: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        x = np.array(part["vector"].tolist(), dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        i, j = np.nonzero(x[a] @ x[b].T >= min_cosine)
        i, j = a[i], b[j]
        root = local_components(len(x), i[i != j], j[i != j])
        linked = np.bincount(root, minlength=len(x))[root] > 1
        ids = part["id"].to_numpy()
        return pd.DataFrame({"root": ids[root[linked]], "id": ids[linked]})

    members = vectors.select(F.col("label").alias("group"), "id", F.size("vector").alias("size"), "vector")
    return compare_in_groups(members, link, "root long, id long")


def embedding_components(vectors: DataFrame, min_cosine: float, passes: int) -> DataFrame:
    """Component of each vector that has a link.  ``vectors`` holds id, label and vector, all usable.

    All labels get ``passes`` passes, crowded ones more.
    """
    first = neighbours(vectors.withColumn("passes", F.lit(passes)), min_cosine, 0).checkpoint()
    crowded = passes_by_label(first, passes).checkpoint()
    linked = first.select("pass", "root", "id")
    if not crowded.filter("passes IS NOT NULL").isEmpty():
        more = neighbours(vectors.join(crowded.filter("passes IS NOT NULL"), "label"), min_cosine, passes)
        linked = linked.unionByName(more.select("pass", "root", "id"))
    if not crowded.filter("passes IS NULL").isEmpty():
        full = compare_labels(vectors.join(crowded.filter("passes IS NULL"), "label", "left_semi"), min_cosine)
        linked = linked.unionByName(full.withColumn("pass", F.lit(-1)))
    linked = linked.filter(F.col("root").isNotNull())
    return connected_components(linked.select(F.xxhash64("pass", "root").alias("set"), "id").distinct())


def neighbours(vectors: DataFrame, min_cosine: float, start: int) -> DataFrame:
    """Each vector's group of links (root, null without any) and log_miss, in the passes from ``start`` to its own ``passes``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for d in np.unique(sizes):
                part = batch.filter(pa.array(sizes == d))
                x = np.array(part.column("vector").to_pylist(), dtype=np.float64)
                passes = part.column("passes").to_numpy()
                for k in range(start, passes.max()):
                    due = passes > k
                    planes = np.random.default_rng([k, int(d)]).normal(size=(int(d), SIGNS))
                    bits = ((x[due] @ planes) > 0) @ (1 << np.arange(SIGNS)[::-1])
                    rows = part.filter(pa.array(due))
                    columns = [pa.array(np.full(len(rows), k, np.int32)), pa.array(bits), *[rows.column(c) for c in ("id", "label", "vector")]]
                    yield pa.RecordBatch.from_arrays(columns, names=["pass", "bits", "id", "label", "vector"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            kept = table.slice(max(0, len(table) - WINDOW))
            keys = pd.factorize(pd.MultiIndex.from_arrays([table["pass"].to_numpy(), table["label"].to_pylist()]))[0]
            edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for i, j in zip(edges, edges[1:]):
                part = table.slice(i, j - i)
                x = _unit(part["vector"])
                root = local_components(len(x), *_linked(x, min_cosine))
                linked = np.bincount(root, minlength=len(x))[root] > 1
                ids = part["id"].to_numpy()
                log_miss = np.full(len(x), np.nan)
                if len(x) > WINDOW:
                    log_miss[:-WINDOW] = _log_miss(part["bits"].to_numpy(), min_cosine)
                told = linked | ~np.isnan(log_miss)
                yield pa.RecordBatch.from_pydict(
                    {
                        "pass": pa.array(part["pass"].to_numpy()[told]),
                        "label": part["label"].combine_chunks().filter(pa.array(told)),
                        "root": pa.array(ids[root[told]], mask=~linked[told]),
                        "id": ids[told],
                        "log_miss": pa.array(log_miss[told], from_pandas=True),
                    }
                )

    return (
        vectors.select("id", "label", "vector", "passes")
        .mapInArrow(hashed, "pass int, bits long, id long, label string, vector array<double>")
        .repartitionByRange("pass", "label", "bits", "id")
        .sortWithinPartitions("pass", "label", "bits", "id")
        .mapInArrow(windows, "pass int, label string, root long, id long, log_miss double")
    )


def link_embeddings(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """One row per vector with its links to vectors of the same label.

    Columns: vec_id, n_links (other vectors at ``min_cosine`` or more),
    component_id (the smallest id reachable by links) and kept.  Vectors that
    are null, zero or hold null or non-finite values, and rows whose label or id
    is null, link with nothing.  Only vectors of equal length are compared.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), values.alias("vector"), finite.alias("finite")
    )
    usable = rows.filter(
        F.col("finite") & F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda v: v != 0)
    ).select("id", F.concat_ws(" ", F.size("vector").cast("string"), null_safe_key("label")).alias("label"), "vector")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    components = embedding_components(usable, min_cosine, passes_needed(largest, min_cosine)).checkpoint()

    def count_links(part: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        x = np.array(part["vector"].tolist(), dtype=np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        close = x[a] @ x[b].T >= min_cosine
        links = np.zeros(len(x), dtype=np.int64)
        if a is b:
            np.fill_diagonal(close, False)
            links = close.sum(axis=1)
        else:
            links[a], links[b] = close.sum(axis=1), close.sum(axis=0)
        return pd.DataFrame({"id": part["id"], "links": links})

    grouped = usable.join(components, "id").select(
        F.col("component").alias("group"), "id", F.size("vector").alias("size"), "vector"
    )
    links = compare_in_groups(grouped, count_links, "id long, links long").groupBy("id").agg(F.sum("links").alias("n_links"))
    found = components.join(links, "id", "left")
    component = F.coalesce("component", "id")
    return rows.select("id").join(found, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
