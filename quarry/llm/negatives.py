"""Hard negatives for contrastive training, from an inverted multi-index.

Each half of the components has its own codebook. A vector's two codes name its
cell. No vector of a cell can score higher with an anchor than the sum of two
half scores: anchor half times codebook entry, plus anchor half length times the
entry's radius. A heap over the two sorted lists of half scores visits the cells
from the highest such sum down. A search ends when each score window it has to
fill is certified: it holds enough rows above the next sum, or lies above it.

Spark deals the vectors, in the order of their cells, to classes of bounded size
and searches every class for each block of anchors. The codebooks only steer
the order of visits; results are exact whatever they hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import staged
from quarry.llm.vectors import exact_floats, first_of_each, matrix, value_classes
from quarry.session import arrow_tasks

#: Entries of each half's codebook, and the most rows it is fitted on.
CODES = 32
SAMPLE_ROWS = 8_192
FIT_ROUNDS = 8
#: Rows multiplied at once during a search, at least.
WAVE_ROWS = 1_024
SLACK = 1e-9

FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _nearest(codebook: np.ndarray, half: np.ndarray) -> np.ndarray:
    return np.argmin((codebook**2).sum(axis=1) - 2.0 * half @ codebook.T, axis=1)


def fit_codebook(half: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Up to ``codes`` centres of the given rows, by k-means from evenly spaced rows."""
    if not len(half):
        return np.zeros((1, half.shape[1]))
    book = half[np.linspace(0, len(half) - 1, min(codes, len(half))).astype(int)].copy()
    for _ in range(FIT_ROUNDS):
        code = _nearest(book, half)
        sums = np.zeros_like(book)
        np.add.at(sums, code, half)
        held = np.bincount(code, minlength=len(book))
        book[held > 0] = sums[held > 0] / held[held > 0, None]
    return book


def _halves(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return v[:, : v.shape[1] // 2], v[:, v.shape[1] // 2 :]


class MultiIndex:
    """The cells of a set of vectors, and the order in which an anchor visits them."""

    def __init__(self, vectors: np.ndarray, cells: np.ndarray, books: list[np.ndarray]):
        self.order = np.argsort(cells, kind="stable")
        cells, begin = np.unique(cells[self.order], return_index=True)
        end = np.append(begin[1:], len(self.order))
        sizes = end - begin
        codes = np.divmod(cells, len(books[1]))
        self.halves = []
        for book, code, half in zip(books, codes, _halves(vectors[self.order]), strict=True):
            used, place = np.unique(code, return_inverse=True)
            away = np.sqrt(((half - book[np.repeat(code, sizes)]) ** 2).sum(axis=1))
            radius = np.zeros(len(used))
            np.maximum.at(radius, np.repeat(place, sizes), away)
            self.halves.append((book[used], radius, place))
        places = zip(self.halves[0][2].tolist(), self.halves[1][2].tolist(), strict=True)
        self.rows = dict(zip(places, zip(begin.tolist(), end.tolist(), strict=True), strict=True))

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Ranges of ``order`` in waves, each with a bound on its scores and all later ones."""
        sums = []
        for (book, radius, _), half in zip(self.halves, _halves(anchor[None, :]), strict=True):
            sums.append(book @ half[0] + np.sqrt((half[0] ** 2).sum()) * radius)
        first, second = (np.argsort(-s, kind="stable").tolist() for s in sums)
        a, b = (np.sort(-s).tolist() for s in sums)
        heap = [(a[0] + b[0], 0, 0)]
        wave, held, bound = [], 0, -heap[0][0]
        while heap:
            total, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            cell = self.rows.get((first[i], second[j]))
            if cell is None:
                continue
            if not wave:
                bound = -total
            wave.append(cell)
            held += cell[1] - cell[0]
            if held >= WAVE_ROWS:
                yield bound, wave
                wave, held = [], 0
        if wave:
            yield bound, wave


def search_windows(
    index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
    anchor: np.ndarray, low: np.ndarray, high: np.ndarray, n: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``n`` highest scores in each window ``low`` to ``high``: positions and scores.

    ``vectors``, ``ids`` and ``allowed`` follow ``index.order``.
    """
    positions, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    floor, ceiling = low.min(), high.max()
    room = SLACK * (1.0 + float(np.abs(anchor.astype(np.float64)).sum()))
    for bound, wave in index.visits(anchor.astype(np.float64)):
        bound += abs(bound) * SLACK + room
        rising = np.sort(scores)
        above = np.searchsorted(rising, high, "right") - np.searchsorted(rising, np.maximum(low, bound), "left")
        if np.all((above >= n) | (low > bound)):
            break
        at = np.concatenate([np.arange(*cell) for cell in wave]) if len(wave) > 1 else np.arange(*wave[0])
        got = vectors[at] @ anchor
        fits = allowed[at] & (got >= floor) & (got <= ceiling)
        positions, scores = np.append(positions, at[fits]), np.append(scores, got[fits])
    order = np.lexsort((ids[positions], -scores))
    positions, scores = positions[order], scores[order]
    out = []
    for lowest, highest in zip(low, high, strict=True):
        inside = np.flatnonzero((scores >= lowest) & (scores <= highest))[:n]
        out.append((positions[inside], scores[inside]))
    return out


class _Rows:
    """One class of points, ready for searches."""

    def __init__(self, points: pa.Table, books: list[np.ndarray], exact: bool):
        self.ids = points["id"].to_numpy()
        self.labels = points["label"].to_numpy()
        self.vectors = matrix(points["v"]).astype(np.float64 if exact else np.int64)
        self.cells = points["cell"].to_numpy()
        self.books = books

    def indexed(self, rows: np.ndarray):
        index = MultiIndex(self.vectors[rows].astype(np.float64), self.cells[rows], self.books)
        order = rows[index.order]
        return index, self.vectors[order], self.ids[order], self.labels[order]


def search_positives(anchors: pa.Table, points: pa.Table, books: list[np.ndarray], n: int) -> pa.Table:
    """Each anchor's ``n`` highest scores among the other points of its label."""
    if not len(anchors) or not len(points):
        return FOUND.empty_table()
    a = matrix(anchors["v"])
    exact = exact_floats(a, matrix(points["v"]))
    a, rows = a.astype(np.float64 if exact else np.int64), _Rows(points, books, exact)
    a_id, a_label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    everything = np.array([-(2**63)]).astype(a.dtype), np.array([2**63 - 1]).astype(a.dtype)
    found = []
    for label in np.unique(a_label):
        same = np.flatnonzero(rows.labels == label)
        if not len(same):
            continue
        index, vectors, ids, _ = rows.indexed(same)
        for i in np.flatnonzero(a_label == label):
            [(at, score)] = search_windows(index, vectors, ids, ids != a_id[i], a[i], *everything, n)
            found += [(a_id[i], p, s, p, s) for p, s in zip(ids[at], score, strict=True)]
    return _table(found)


def search_negatives(anchors: pa.Table, points: pa.Table, books: list[np.ndarray], n: int) -> pa.Table:
    """The ``n`` highest scores of other labels in the window of each of an anchor's positives."""
    if not len(anchors) or not len(points):
        return FOUND.empty_table()
    a = matrix(anchors["v"])
    exact = exact_floats(a, matrix(points["v"]))
    a, rows = a.astype(np.float64 if exact else np.int64), _Rows(points, books, exact)
    index, vectors, ids, labels = rows.indexed(np.arange(len(points)))
    found = []
    for i, positives in enumerate(anchors["positives"].to_pylist()):
        low = np.array([p["low"] for p in positives]).astype(a.dtype)
        high = np.array([p["high"] for p in positives]).astype(a.dtype)
        allowed = labels != anchors["label"][i].as_py()
        windows = search_windows(index, vectors, ids, allowed, a[i], low, high, n)
        for p, (at, score) in zip(positives, windows, strict=True):
            name = anchors["id"][i].as_py(), p["id"], p["score"]
            found += [(*name, v, s) for v, s in zip(ids[at], score, strict=True)]
    return _table(found)


def _table(found: list[tuple]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [[] for _ in FOUND]
    return pa.table([np.array(c, dtype=np.int64) for c in columns], schema=FOUND)


def _with_cells(points: DataFrame) -> tuple[DataFrame, list[np.ndarray]]:
    """``points`` with their ``cell``, and the two codebooks, fitted on up to SAMPLE_ROWS rows."""
    sample = points.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    books = [fit_codebook(half) for half in _halves(matrix(sample["v"]).astype(np.float64))]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_nearest(b, h) for b, h in zip(books, _halves(matrix(batch["v"])), strict=True)]
            cells = pa.array(codes[0] * len(books[1]) + codes[1], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    return staged(arrow_tasks(points).mapInArrow(assign, f"{fields}, cell long"), "cells"), books


def _search(anchors: DataFrame, points: DataFrame, blocks: int, classes: int, search, *given) -> DataFrame:
    """``search`` for every block of anchors in every class of points."""
    asked = anchors.withColumn("class", F.explode(F.sequence(F.lit(0), F.lit(classes - 1))))
    offered = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    fields = ", ".join(f"{name} long" for name in FOUND.names)
    return (
        asked.groupBy("block", "class")
        .cogroup(offered.groupBy("block", "class"))
        .applyInArrow(lambda a, p: search(a, p, *given), fields)
    )


def hard_negatives(
    anchors: DataFrame, points: DataFrame, positives: int = 5, negatives: int = 3,
    low_percent: int = 50, high_percent: int = 95,
) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    Inputs come from ``integer_vectors`` with a whole-number ``label``; rows
    without one take no part. An anchor's positives are the other points of its label with the highest
    inner products. Negatives have another label and a score from
    ``low_percent`` to ``high_percent`` of the positive's. Ties go to the
    smaller id. Anchors without positives and positives without negatives
    give no rows, nor do empty tables.
    """
    anchors, points = anchors.where("label is not null"), points.where("label is not null")
    placed, books = _with_cells(points)
    cells = value_classes(placed, "cell")
    placed = staged(
        placed.withColumn("class", cells.of(F.col("cell").cast("double"), F.col("id"))), "cell-classes"
    )
    some = value_classes(anchors, "norm", least=1)
    asked = anchors.select("id", "v", "label", some.of(F.col("norm"), F.col("id")).alias("block"))

    same = _search(asked, placed, some.count, cells.count, search_positives, books, positives)
    first = first_of_each(same, ["anchor_id"], positives, "vec_id")
    score = F.col("positive_score")
    whole = score.cast("decimal(38,0)")
    windows = staged(
        first.groupBy(F.col("anchor_id").alias("id")).agg(
            F.collect_list(
                F.struct(
                    F.col("positive_id").alias("id"),
                    score.alias("score"),
                    F.ceil(whole * low_percent / 100).cast("long").alias("low"),
                    F.floor(whole * high_percent / 100).cast("long").alias("high"),
                )
            ).alias("positives")
        ),
        "positive-windows",
    )
    other = _search(
        asked.join(windows, "id"), placed, some.count, cells.count, search_negatives, books, negatives
    )
    best = first_of_each(other, ["anchor_id", "positive_id"], negatives, "vec_id")
    return best.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
