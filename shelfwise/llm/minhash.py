"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the weighted set of its five-word shingles; repeated ones weigh
a little more.  Every shingle sends
a Poisson stream of arrivals, at a rate equal to its weight, to random
registers; a register keeps the shingle that arrives first.  Two documents agree
in a register with the probability Jaccard similarity of their weighted
shingles.  Streams are followed only until all registers are taken, so a
signature costs little more than one arrival per shingle.

Registers are read in bands.  Documents that agree in a whole band are
candidates; candidates gather into groups, and inside a group every two
documents are compared exactly on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import unused_name, whole_text
from .groups import compare_in_groups, connected_components, local_components

SHINGLE_WORDS = 5
BANDS = 24
ROWS_PER_BAND = 6
MIN_SIMILARITY = 0.8
#: Texts that are shingled in one go.
SLICE_ROWS = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, the text of each shingle, and a hash of each text's word sequence.

    Words are lower-cased and parted by white space.  A text with fewer words
    than a shingle is one shingle; a text without words has none and hash 0.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    flat = words.flatten().dictionary_encode()
    distinct = np.fromiter(
        (xxhash.xxh64_intdigest(w.as_py() or "") for w in flat.dictionary), dtype=np.uint64, count=len(flat.dictionary)
    )
    h = distinct[flat.indices.to_numpy()] if len(flat) else np.zeros(0, dtype=np.uint64)
    n = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    blank = np.array([t == "" for t in pc.utf8_trim_whitespace(texts).to_pylist()], dtype=bool)
    ends = np.cumsum(n)
    starts = ends - n
    padded = np.concatenate([h, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    count = np.where(blank, 0, np.maximum(n - SHINGLE_WORDS + 1, 1))
    doc = np.repeat(np.arange(len(n)), count)
    first = np.repeat(starts - (np.cumsum(count) - count), count) + np.arange(count.sum())
    left = ends[doc] - first
    total = np.zeros(len(doc), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total = total * _ODD + np.where(left > i, padded[first + i], np.uint64(0))
    sequence = np.zeros(len(n), dtype=np.uint64)
    place = np.arange(len(h)) - np.repeat(starts, n)
    np.add.at(sequence, np.repeat(np.arange(len(n)), n), mix(h + _ODD * place.astype(np.uint64)))
    sequence[blank] = 0
    return mix(total), doc, sequence


def weigh(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per document with their number of occurrences: hashes, documents and weights."""
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return hashes[at], doc[at], np.diff(np.append(at, len(doc)))


def signatures(hashes: np.ndarray, doc: np.ndarray, weights: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``size`` registers per document; all zero for one without shingles."""
    rate = 1 + np.log(weights)
    total = np.bincount(doc, rate, n_docs)
    present = total > 0
    until = np.where(present, size / np.maximum(total, 1) * (np.log(size) + 2), 0.0)
    earliest = np.full(n_docs * size, np.inf)
    holder = np.zeros(n_docs * size, dtype=np.uint64)
    draw = mix(hashes + _ODD)
    time = -np.log(_uniform(draw)) / rate
    while True:
        live = np.flatnonzero(time <= until[doc])
        while len(live):
            register = doc[live] * size + (mix(draw[live] ^ _ODD) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, register, time[live])
            won = earliest[register] == time[live]
            holder[register[won]] = hashes[live[won]]
            draw[live] = mix(draw[live] + _ODD)
            time[live] -= np.log(_uniform(draw[live])) / rate[live]
            live = live[time[live] <= until[doc[live]]]
        open_docs = present & np.isinf(earliest.reshape(n_docs, size)).any(axis=1)
        if not open_docs.any():
            return holder.reshape(n_docs, size)
        until[open_docs] *= 1.5


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per band of registers."""
    parts = signature.reshape(len(signature), bands, -1)
    out = np.zeros(parts.shape[:2], dtype=np.uint64)
    for i in range(parts.shape[2]):
        out = mix(out * _ODD + parts[:, :, i])
    return out.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        hashes, doc, sequence = shingles(batch.column("text"))
        hashes, doc, weights = weigh(hashes, doc)
        n = len(sequence)
        bands = band_hashes(signatures(hashes, doc, weights, n, BANDS * ROWS_PER_BAND), BANDS)
        content = np.zeros(n, dtype=np.uint64)
        np.add.at(content, doc, mix(hashes ^ _ODD) * weights.astype(np.uint64))
        flat = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
        columns = [batch.column("id"), pa.array(sequence.view(np.int64)), pa.array(content.view(np.int64)), flat]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "sequence", "content", "bands"])


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """One row per document with its class of near-duplicates.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles (lower-cased, parted by white space) is at least
    ``min_similarity``; classes are what links connect.  Columns: doc_id,
    class_id (the smallest id of the class), class_size and kept (the document
    with that id).  Texts without words are classes of their own, as are rows
    without an id.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), whole_text(text).alias("text"))
    signed = rows.filter("id IS NOT NULL").mapInArrow(_sign, "id long, sequence long, content long, bands array<long>").checkpoint()
    # Copies of one word sequence are settled at once and only their first id goes on.
    texts = (
        signed.filter("sequence != 0").groupBy("sequence", "content").agg(F.min("id").alias("first_id")).checkpoint()
    )
    firsts = signed.join(texts, F.col("id") == F.col("first_id"), "left_semi").dropDuplicates(["id"])
    banded = firsts.select("id", F.posexplode("bands").alias("band", "hash")).select(
        F.xxhash64("band", "hash").alias("set"), "id"
    ).checkpoint()
    shared = banded.groupBy("set").count().filter("count > 1").select("set")
    groups = connected_components(banded.join(shared, "set")).checkpoint()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            hashes, doc, _ = shingles(batch.column("text"))
            hashes, doc, _ = weigh(hashes, doc)
            at = np.searchsorted(doc, np.arange(len(batch) + 1))
            packed = [hashes[i:j].tobytes() for i, j in zip(at, at[1:])]
            columns = [batch.column("group"), batch.column("id"), pa.array(np.diff(at)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "id", "size", "shingles"])

    members = (
        rows.join(groups.withColumnRenamed("component", "group"), "id")
        .dropDuplicates(["id"])
        .select("group", "id", "text")
        .mapInArrow(sets, "group long, id long, size long, shingles binary")
        .checkpoint()
    )

    def link(part: pd.DataFrame, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
        i, j = similar_pairs([np.frombuffer(s, dtype=np.uint64) for s in part["shingles"]], a, b, min_similarity)
        root = local_components(len(part), i, j)
        linked = np.bincount(root, minlength=len(part))[root] > 1
        ids = part["id"].to_numpy()
        piece = int(part["low"].iloc[0]) << 32 | int(part["high"].iloc[0])
        return pd.DataFrame({"piece": piece, "root": ids[root[linked]], "id": ids[linked]})

    links = compare_in_groups(members, link, "piece long, root long, id long")
    classes = connected_components(links.select(F.xxhash64("piece", "root").alias("set"), "id")).checkpoint()
    by_text = texts.join(classes, F.col("first_id") == F.col("id"), "left").select(
        "sequence", "content", F.coalesce("component", "first_id").alias("class_id")
    )
    placed = signed.select("id", "sequence", "content").join(by_text, ["sequence", "content"], "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id")
    ).checkpoint()
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")).checkpoint()
    known = placed.join(sizes, "class_id").select(
        F.col("id").alias("doc_id"), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept")
    )
    nameless = rows.filter("id IS NULL").select(
        F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept")
    )
    return known.unionByName(nameless)


#: Distinct shingles that are compared at once.
_SLAB = 4096


def similar_pairs(
    sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i in ``a``, j in ``b``) of the sets whose Jaccard similarity is high enough.

    Counts common elements for all pairs at once, as products of 0/1 matrices.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    useful = times[element] > 1
    owner, element = owner[useful], np.unique(element[useful], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, _SLAB):
        i, j = np.searchsorted(element, (start, start + _SLAB))
        has = np.zeros((len(sets), _SLAB), dtype=np.float32)
        has[owner[i:j], element[i:j] - start] = 1
        common += has[a] @ has[b].T
    both = size[a][:, None] + size[b][None, :] - common
    i, j = np.nonzero(common >= min_similarity * both - 1e-6 * both)
    different = a[i] != b[j]
    return a[i[different]], b[j[different]]


def keep_one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id; all columns stay."""
    gone = unused_name(docs, "gone_id")
    dropped = near_duplicates(docs, doc_id, text).filter(~F.col("kept")).select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col(doc_id) == F.col(gone), "left_anti")
