"""Document quality by ordinal cumulative-link regression on graded ratings.

A text is described by the hashed five-byte sequences and word beginnings that
it contains and by how much it repeats itself.  One weight per feature gives a text its score, and
ordered thresholds on that score separate the grades:
P(grade > g) = logistic(score - threshold[g]).  Only features whose mean grade
departs clearly from the overall mean carry a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored

HASH_BITS = 18
#: Sequences come first, then the beginnings of words, which are hashed apart.
HASHED = 2 << HASH_BITS
#: Features after the hashed ones: sixteenths of the distinct sequences that a text should have.
REPETITION_STEPS = 17
FEATURES = HASHED + REPETITION_STEPS
#: The model is fitted on at most this many rated documents, those with the smallest id hashes.
FIT_DOCUMENTS = 20_000
#: Standard errors by which the mean grade with a feature must differ from the overall one.  There
#: are many more sequences than beginnings of words, so more of them differ by chance.
LEAST_DEPARTURE, LEAST_WORD_DEPARTURE = 7.0, 5.0
#: Features of this many texts are held and passed on together.
DESCRIBED_TEXTS = 256
PASSES, LEARNING_RATE = 12, 0.2
GRADE_COLUMNS = ("expected_grade", "tail_probability", "selected")


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature, and the increasing thresholds between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, text: str | None) -> float:
        sequences, repetition = _sequences(text)
        weighted = sequences[self.weights[sequences] != 0]
        return float(self.weights[np.unique(weighted)].sum() + self.weights[repetition])


def _sequences(text: str | None) -> tuple[np.ndarray, int]:
    """Hashes of all five-byte sequences and of the first six bytes of words, and the repetition feature."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass") + bytes(6), np.uint8) \
        .astype(np.uint64)
    codes = data[1:-5] | data[2:-4] << 8 | data[3:-3] << 16 | data[4:-2] << 24 | data[5:-1] << 32
    at = np.flatnonzero((data[:-6] <= 32) & (data[1:-5] > 32))
    words = codes[at] | data[at + 6] << 40
    hashes, begins = ((x * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
                      for x in (codes, words))
    cells = 4096
    filled = np.count_nonzero(np.bincount(hashes % cells, minlength=cells))
    expected = cells * -np.expm1(-len(hashes) / cells)
    return np.append(hashes, begins + (1 << HASH_BITS)), HASHED + min(REPETITION_STEPS - 1, int(16 * filled / expected))


def _features(text: str | None) -> np.ndarray:
    """All features of a text, each once."""
    sequences, repetition = _sequences(text)
    return np.append(np.unique(sequences), repetition).astype(np.int32)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grades and features of rated texts, a few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), DESCRIBED_TEXTS):
            some = batch.slice(at, DESCRIBED_TEXTS)
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([_features(text.as_py()) for text in some.column(1)], pa.list_(pa.int32()))],
                names=["grade", "features"])


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _improve(weights: np.ndarray, thresholds: np.ndarray, features: list[np.ndarray],
             grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adaptive gradient steps on the likelihood of ``grades``, one document at a time."""
    weights, thresholds = weights.copy(), thresholds.copy()
    squares = np.full(len(weights), 1.0)
    last = len(thresholds)
    for row in np.concatenate([np.random.default_rng(p).permutation(len(grades))
                               for p in range(PASSES)]).astype(int):
        at, grade = features[row], grades[row]
        score = weights[at].sum()
        below = _logistic(thresholds[grade] - score) if grade < last else 1.0
        under = _logistic(thresholds[grade - 1] - score) if grade else 0.0
        slope = below + under - 1
        squares[at] += slope * slope
        weights[at] += LEARNING_RATE * slope / np.sqrt(squares[at])
        likelihood = max(below - under, 1e-3)
        if grade < last:
            thresholds[grade] += LEARNING_RATE * below * (1 - below) / likelihood / 5
        if grade:
            thresholds[grade - 1] -= LEARNING_RATE * under * (1 - under) / likelihood / 5
        thresholds = np.maximum.accumulate(thresholds)
    return weights, thresholds


def fit_grades(docs: DataFrame, ratings: DataFrame, top_grade: int,
               fit_documents: int = FIT_DOCUMENTS) -> GradeModel:
    """Fit the model to ``ratings`` (``doc_id``, ``grade`` from 0 to ``top_grade``) of ``docs``.

    At most ``fit_documents`` ratings are used; null grades are left out.
    Without any rating all weights and thresholds are 0.
    """
    rated = ratings.where("grade is not null and doc_id is not null") \
        .select("doc_id", F.col("grade").cast("int").alias("grade")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents)

    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").select("grade", "text")
        .mapInArrow(_described, "grade int, features array<int>"), "rated-features")
    size, mean, deviation = sample.agg(F.count("*"), F.avg("grade"), F.stddev_pop("grade")).first()
    weights, thresholds = np.zeros(FEATURES), np.zeros(top_grade)
    if not size or not deviation:
        return GradeModel(weights, thresholds)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(FEATURES), np.zeros(FEATURES)
        for batch in batches:
            grades = np.repeat(batch.column(0).to_numpy(),
                               batch.column(1).value_lengths().to_numpy())
            features = batch.column(1).flatten().to_numpy()
            counts += np.bincount(features, minlength=FEATURES)
            sums += np.bincount(features, grades, minlength=FEATURES)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int64()), pa.array(counts[at]), pa.array(sums[at])],
            names=["feature", "documents", "grades"])

    totals = sample.mapInArrow(counted, "feature bigint, documents double, grades double") \
        .groupBy("feature").agg(F.sum("documents").alias("documents"), F.sum("grades").alias("grades"))
    departure = F.abs(F.col("grades") - F.col("documents") * mean) / (
        deviation * F.sqrt("documents"))
    telling = np.sort([row["feature"] for row in
                       totals.where(departure >= F.when(F.col("feature").between(1 << HASH_BITS, HASHED - 1), LEAST_WORD_DEPARTURE)
                                    .otherwise(LEAST_DEPARTURE)).select("feature").collect()]) \
        .astype(np.int64)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            features = rows.flatten().to_numpy()
            at = np.minimum(np.searchsorted(telling, features), max(len(telling) - 1, 0))
            hit = telling[at] == features if len(telling) else np.zeros(len(features), bool)
            ends = np.concatenate([[0], np.cumsum(hit)])[rows.offsets.to_numpy() - rows.offsets[0].as_py()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                           pa.array(at[hit], pa.int32()))],
                names=["grade", "features"])

    # The sample is bounded, so its weighted features fit into one task.
    rated = sample.mapInArrow(selected, "grade int, features array<int>").repartition(1) \
        .sortWithinPartitions("features", "grade")
    found, thresholds = _fitted(rated, len(telling), top_grade)
    weights[telling] = found
    return GradeModel(weights, thresholds)


def _fitted(rated: DataFrame, size: int, top_grade: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of ``size`` features and the thresholds, fitted in one task."""
    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, grades = [], []
        for batch in batches:
            features.extend(row.values.to_numpy() for row in batch.column(1))
            grades.extend(batch.column(0).to_pylist())
        if grades:
            better = _improve(np.zeros(size), np.zeros(top_grade), features, np.array(grades))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tolist()], pa.list_(pa.float64())) for x in better],
                names=["weights", "thresholds"])

    row = rated.mapInArrow(improve, "weights array<double>, thresholds array<double>").first()
    return np.array(row["weights"]), np.array(row["thresholds"])


def graded_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``selected`` to ``docs``.

    ``tail_probability`` is that of the highest grade, and documents with at
    least even odds are selected.  Whole texts are read; a null text counts as
    empty, and each of repeated rows is graded.  Columns that already have one
    of the new names are replaced.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("score"))) for t in model.thresholds]
    return docs.select(F.struct("*").alias("document"), score("text").alias("score")).select(
        *(F.col("document")[c].alias(c) for c in docs.columns if c not in GRADE_COLUMNS),
        sum(above[1:], above[0]).alias("expected_grade"), above[-1].alias("tail_probability"),
        (above[-1] >= 0.5).alias("selected"))


def selected_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows of ``docs`` that the model selects, with all their columns."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return graded_documents(rows, model).where("selected").select("document.*")
