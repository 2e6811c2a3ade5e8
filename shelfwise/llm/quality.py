"""A document quality classifier: a kernel ridge score with isotonic calibration.

Every text is reduced to a short vector of statistics (length, word shape,
repetition, shares of byte classes).  Random Fourier features of that vector
approximate a Gaussian kernel, so a linear ridge fit on them separates curved
classes.  Each partition sums its own part of the normal equations; these
fixed-size sums are added up row by row of the matrix, so that one matrix reaches the driver.  Rows kept out of the ridge fit calibrate
the score to a probability with an isotonic (never decreasing) curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import whole_text


@dataclass(frozen=True)
class ClassifierSettings:
    """Parameters of the fit.

    ``max_rows`` bounds the labelled rows used, drawn by a hash of their ids;
    everything else about the fit has a fixed size.
    """

    n_features: int = 256
    kernel_width: float = 4.0
    ridge: float = 1.0
    max_rows: int = 200_000
    threshold: float = 0.7
    seed: int = 7


_UPPER = np.arange(ord("A"), ord("Z") + 1)
_LOWER = np.arange(ord("a"), ord("z") + 1)
_DIGIT = np.arange(ord("0"), ord("9") + 1)
_SPACE = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_STOP = np.array([ord(c) for c in ".,;:'\"-"])
_SYMBOL = np.setdiff1d(np.arange(0x21, 0x7F), np.concatenate([_UPPER, _LOWER, _DIGIT, _STOP]))

#: Number of statistics per text.
N_STATISTICS = 13


def text_statistics(data: bytes) -> list[float]:
    """Statistics of one text (UTF-8); all zero for a text without words."""
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    n, n_words = len(data), len(words)
    visible = n - counts[_SPACE].sum()
    lines = data.split(b"\n")
    share = [counts[c].sum() / visible for c in (_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL)]
    seen = counts[counts > 0] / n
    half = words[: (n_words + 1) // 2]
    return [
        float(np.log1p(n)),
        float(np.log1p(visible / n_words)),
        *map(float, share),
        float(np.log(len(set(words)) / n_words)),
        float(len(set(half)) / len(half)),
        float(np.log1p(n_words / len(lines))),
        len(set(lines)) / len(lines),
        float(-(seen * np.log(seen)).sum()),
        float(max(map(len, words)) ** 0.5),
    ]


def add_statistics(docs: DataFrame, text: str = "text", out: str = "statistics") -> DataFrame:
    """Add the array of text statistics; null counts as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(v.as_buffer().to_pybytes()) for v in texts], pa.list_(pa.float64()))

    return docs.withColumn(out, statistics(whole_text(text).cast("binary")))


@dataclass(frozen=True)
class QualityModel:
    """Everything a worker needs to score; a few hundred kilobytes at most."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * (2 / len(self.phases)) ** 0.5
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.knots, self.levels), 0.0, 1.0)


def isotonic_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots and levels of the best never-decreasing fit of ``labels`` to ``scores``.

    Pools neighbouring blocks while their means fall.  Each block gives one
    knot, at the mean score of its rows, so that scores between two blocks
    are interpolated instead of tied.
    """
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []  # rows, sum of labels, sum of scores
    for s, y in zip(scores[order].tolist(), labels[order].tolist()):
        blocks.append([1.0, y, s])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    n, y, s = np.array(blocks).T
    return s / n, (y + 0.5 * y.sum() / n.sum()) / (n + 0.5)


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    x = np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, N_STATISTICS)
    return x, batch.column("label").to_numpy(zero_copy_only=False).astype(float)


def fit_quality_model(labelled: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> QualityModel:
    """Fit on ``labelled``: statistics (array), label (0 or 1) and fold (0 fits the ridge, 1 calibrates).

    Without any labelled rows every text scores 0.5.
    """
    rng = np.random.default_rng(settings.seed)
    d, m = N_STATISTICS, settings.n_features
    frequencies = rng.normal(size=(d, m)) / settings.kernel_width
    phases = rng.uniform(0, 2 * np.pi, m)
    cells = [F.col("statistics")[i] for i in range(d)]
    moments = labelled.agg(*[f(c) for c in cells for f in (F.avg, F.stddev_pop)]).first()
    mean = np.array([v or 0.0 for v in moments[0::2]])
    scale = np.array([v or 1.0 for v in moments[1::2]])
    start = QualityModel(mean, scale, frequencies, phases, np.zeros(m + 1), np.zeros(1), np.full(1, 0.5))

    def equation_rows(rows: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
        lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * (m + 2), pa.array(values.ravel()))
        return {"row": pa.array(rows, pa.int32()), "part": lists}

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((m + 1, m + 2))
        empty = True
        for batch in batches:
            x, y = _matrix(batch)
            f = start.features(x)
            total += f.T @ np.column_stack([f, y])
            empty = empty and not len(x)
        if not empty:
            yield pa.RecordBatch.from_pydict(equation_rows(np.arange(m + 1), total))

    def add_parts(parts: pa.Table) -> pa.Table:
        values = parts["part"].combine_chunks().flatten().to_numpy().reshape(-1, m + 2)
        return pa.table(equation_rows(np.array([parts["row"][0].as_py()]), values.sum(axis=0)))

    columns = "row int, part array<double>"
    parts = labelled.filter("fold = 0").mapInArrow(normal_equations, columns)
    total = np.zeros((m + 1, m + 2))
    for line in parts.groupBy("row").applyInArrow(add_parts, columns).collect():
        total[line["row"]] = line["part"]
    penalty = settings.ridge * np.eye(m + 1)
    penalty[-1, -1] = 1e-6
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    fitted = QualityModel(mean, scale, frequencies, phases, weights, np.zeros(1), np.full(1, 0.5))

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _matrix(batch)
            yield pa.RecordBatch.from_pydict({"raw": fitted.raw(x), "label": y})

    rows = labelled.filter("fold = 1").mapInArrow(raw_scores, "raw double, label double").toPandas()
    if not len(rows):
        return fitted
    knots, levels = isotonic_curve(rows["raw"].to_numpy(), rows["label"].to_numpy())
    return QualityModel(mean, scale, frequencies, phases, weights, knots, levels)


#: Partitions over which the bounded training rows are spread, and so the number of partial sums.
FIT_PARTITIONS = 12


def _fold(doc_id: str) -> Column:
    """crc32 of the id as text, modulo 4: 0 and 1 fit the ridge, 3 calibrates and 2 is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


def learn_quality(described: DataFrame, labels: DataFrame, settings: ClassifierSettings = ClassifierSettings()) -> QualityModel:
    """Fit a model on the labelled rows of ``described`` (doc_id, statistics) that are not held out.

    ``labels`` holds doc_id and quality; a null quality is no label.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().filter(_fold("doc_id") != 2)
    labelled = (
        described.join(known, "doc_id")
        .select("doc_id", "statistics", "label", (_fold("doc_id") == 3).cast("int").alias("fold"))
        .checkpoint()
    )
    n = labelled.count()
    if n > settings.max_rows:
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
        labelled = labelled.filter(draw < settings.max_rows / n)
    return fit_quality_model(labelled.repartition(FIT_PARTITIONS, "doc_id"), settings)


def add_score(described: DataFrame, model: QualityModel, statistics: str = "statistics", out: str = "score") -> DataFrame:
    """Add the quality score, 0 to 1, of each row of text statistics."""

    @F.arrow_udf("double")
    def score(arrays: pa.Array) -> pa.Array:
        x = arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        return pa.array(model.score(x))

    return described.withColumn(out, score(statistics))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Score every document for quality and return doc_id, held_out, score and predicted.

    Learns from ``labels`` (doc_id, quality), but never from the held-out
    quarter.  Only the text is scored.  Null and empty texts get the score of a
    text without words; a row without an id is never held out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = add_statistics(rows).drop("text").checkpoint()
    scored = add_score(described, learn_quality(described, labels, settings))
    held_out = F.coalesce(_fold("doc_id") == 2, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= settings.threshold).cast("int").alias("predicted")
    )


def keep_good(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts; all columns stay."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    model = learn_quality(add_statistics(rows).drop("text").checkpoint(), labels, settings)
    described = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    scored = add_score(add_statistics(described).drop("text"), model)
    return scored.filter(F.col("score") >= settings.threshold).select("doc.*")
