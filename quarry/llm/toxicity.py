"""Severity of toxic text by cumulative-link ordinal regression.

Grades are ordered: 0, 1, 2, ... One weight per hashed word is shared by all
thresholds: P(grade <= k) = s(threshold_k - score), with s the logistic
function. A penalty on the weights' absolute values leaves only words that
matter, so long documents gather no noise from the many that don't.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import read_documents
from quarry.llm.hashing import (
    byte_set,
    lower_bytes,
    range_hash,
    running_hash,
    slices,
    text_bytes,
    word_bounds,
)
from quarry.session import arrow_tasks
from quarry.sources.tables import read_table

FEATURE_BITS = 20
#: Besides whole words, longer words' first bytes count, so inflected forms share weight.
STEM_BYTES = (4, 6)
#: Labelled documents that the weights are fitted on, taken in order of a hash of their id.
MAX_LABELLED = 12_000
PENALTY = 1e-3
STEPS = 200
#: A document counts as toxic from this probability of any grade above 0.
TOXIC_FROM = 0.3
#: Labelled documents that a word must occur in to get a weight.
LEAST_DOCUMENTS = 8

_NO_LETTER = byte_set(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and threshold k (column)."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, feature) of the distinct lower-case words and stems in each text."""
    data, bounds = text_bytes(texts)
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end in slices(bounds):
        part = lower_bytes()[data[bounds[begin] : bounds[end]]]
        start, stop, first = word_bounds(part, bounds[begin : end + 1] - bounds[begin], _NO_LETTER)
        row = np.repeat(np.arange(begin, end), np.diff(first))
        sums, kinds = running_hash(part), [(row, start, stop)]
        for n in STEM_BYTES:
            long = stop - start > n
            kinds.append((row[long], start[long], start[long] + n))
        pairs = [
            (r << FEATURE_BITS) | (range_hash(sums, a, b) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            for r, a, b in kinds
        ]
        pairs = np.unique(np.concatenate(pairs))
        rows.append(pairs >> FEATURE_BITS)
        features.append(pairs & ((1 << FEATURE_BITS) - 1))
    return np.concatenate(rows), np.concatenate(features)


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    penalty: float = PENALTY,
    steps: int = STEPS,
    least_documents: int = LEAST_DOCUMENTS,
) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps on (row, feature) pairs.

    With a single grade in ``grades`` there is nothing to separate, and every
    score stays at zero below or above all thresholds.
    """
    top = int(grades.max(initial=0))
    size = 1 << FEATURE_BITS
    if top == 0:
        return OrdinalModel(np.zeros(size), np.array([20.0]))
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(1e-6, 1 - 1e-6)
    thresholds = np.log(share / (1 - share))
    # Words of a few documents only would let the fit learn those by heart.
    common = np.bincount(features, minlength=size)[features] >= least_documents
    rows = rows[common]
    used, columns = np.unique(features[common], return_inverse=True)
    counts = np.bincount(columns)
    # A common word's step is shorter: its gradient sums over more rows.
    rate = 4.0 / (np.sqrt(counts / len(grades)) * np.sqrt(max(1.0, len(rows) / len(grades))) + 1e-3)
    weights = look = np.zeros(len(used))
    momentum = 1.0
    edges = lambda t: np.concatenate([[-np.inf], t, [np.inf]])
    for _ in range(steps):
        score = np.bincount(rows, look[columns], len(grades))
        low, high = edges(thresholds)[grades], edges(thresholds)[grades + 1]
        upper, lower = _logistic(high - score), _logistic(low - score)
        inside = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        slope = (up - down) / len(grades)
        gradient = np.bincount(columns, slope[rows], len(used))
        stepped = look - rate * gradient
        new = np.sign(stepped) * np.maximum(np.abs(stepped) - rate * penalty, 0)
        nxt = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if ((look - new) * (new - weights)).sum() > 0:
            nxt, look = 1.0, new
        else:
            look = new + (momentum - 1) / nxt * (new - weights)
        weights, momentum = new, nxt
        move = [down[grades == k + 1].sum() - up[grades == k].sum() for k in range(top)]
        thresholds = np.sort(thresholds - np.clip(np.array(move) / len(grades), -0.5, 0.5))
    full = np.zeros(size)
    full[used] = weights
    return OrdinalModel(full, thresholds)


def fit_severity(docs: DataFrame, grades: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel:
    """Fit on the documents that ``grades`` (``doc_id``, ``grade`` from 0) names.

    At most ``max_labelled`` grades are used. Rows without a grade are left
    out.
    """
    chosen = (
        grades.where(F.col("grade").isNotNull())
        .select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(max_labelled)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, features = word_features(batch.column("text"))
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            parts = np.split(features.astype(np.int32), ends[1:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["grade", "features"],
            )

    labelled = arrow_tasks(docs).select("doc_id", "text").join(chosen, "doc_id")
    found = labelled.select("grade", "text").mapInArrow(extract, "grade int, features binary").collect()
    words = [np.frombuffer(r["features"], np.int32) for r in found]
    rows = np.repeat(np.arange(len(found)), [len(w) for w in words])
    features = np.concatenate([np.zeros(0, np.int32), *words])
    return fit_ordinal(rows, features, np.array([r["grade"] for r in found], dtype=np.int64))


def score_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """One row per document: ``doc_id``, ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``grade`` counts the thresholds that are more likely passed than not;
    ``toxic`` holds from a probability of ``TOXIC_FROM`` for any grade above 0. A null or empty text scores
    as one without known words.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = fitted.value
        for batch in batches:
            rows, features = word_features(batch.column("text"))
            above = own.above(np.bincount(rows, own.weights[features], batch.num_rows))
            grade = (above > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(above.sum(axis=1)),
                    pa.array(grade.astype(np.int32)),
                    pa.array(above[:, 0] > TOXIC_FROM),
                ],
                ["doc_id", "severity", "grade", "toxic"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return (
        arrow_tasks(docs)
        .select("doc_id", "text")
        .mapInArrow(score, f"doc_id {kind}, severity double, grade int, toxic boolean")
    )


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades from reviewers' flags: 0 harmless, 1 toxic, 2 toxic and badly written too."""
    worse = F.coalesce((F.col("quality") == 0).cast("int"), F.lit(0))
    return labels.select("doc_id", (F.col("toxic") * (1 + worse)).alias("grade"))


def toxic_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected severity of every document."""
    docs = read_documents(spark, data_dir)
    return score_severity(docs, fit_severity(docs, severity_grades(read_table(spark, data_dir, "labels"))))
