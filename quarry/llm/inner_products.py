"""Exact search for the greatest inner products, by vector length.

Vectors are grouped into classes of similar length. Each query first meets the
longest vectors; its k-th best product there is a floor for all others. A class
can matter to a query only if ``floor <= |query| * |longest of the class|``, so
the rest is never sent to it. Within a class the same ratio is the least cosine
a vector needs. Where it is high, vectors are ruled out by a few coordinates;
where it is low, by their length alone. All that remain are multiplied.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import staged
from quarry.llm.vectors import (
    Classes,
    exact_floats,
    first_of_each,
    integer_vectors,
    matrix,
    value_classes,
)
from quarry.session import arrow_tasks
from quarry.sources.tables import read_table

#: Least cosine from which coordinates rule out more than they cost.
COORDINATE_COSINE = 0.85
#: Coordinates compared, those largest in the query.
COORDINATES = 4
#: Room for rounding in all comparisons that rule vectors out.
SLACK = 1e-9
#: Products held at once in a task.
PRODUCTS = 1 << 21
#: Below every score.
NO_FLOOR = -(2**63)

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def coordinate_survivors(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Positions of the unit vectors whose cosine with ``query`` can reach ``cosine``.

    Two unit vectors within an angle t of each other differ by at most t in
    their angle to any axis, which bounds each coordinate from both sides.
    """
    axes = np.argsort(-np.abs(query))[:COORDINATES]
    reach = np.arccos(np.clip(cosine, -1.0, 1.0))
    left = np.arange(len(units))
    for axis in axes:
        angle = np.arccos(np.clip(query[axis], -1.0, 1.0))
        low = np.cos(min(np.pi, angle + reach)) - SLACK
        high = np.cos(max(0.0, angle - reach)) + SLACK
        at = units[left, axis]
        left = left[(at >= low) & (at <= high)]
    return left


def _best(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int):
    """Row, column and score of each row's k highest scores from its floor on, own rows left out."""
    scores[own] = NO_FLOOR
    least = floor
    if scores.shape[1] > k:
        least = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    row, col = np.nonzero((scores >= least[:, None]) & ~own)
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first], scores[row[first], col[first]].astype(np.int64)


def search_class(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """The k best points of one class for each query of one block, none below the query's floor."""
    if not len(queries) or not len(points):
        return FOUND.empty_table()
    q, p = matrix(queries["v"]), matrix(points["v"])
    if exact_floats(q, p):
        q, p = q.astype(np.float64), p.astype(np.float64)
    q_id, q_norm = queries["id"].to_numpy(), queries["norm"].to_numpy()
    floor = queries["floor"].to_numpy().astype(q.dtype)
    order = np.argsort(-points["norm"].to_numpy(), kind="stable")
    p, p_id, p_norm = p[order], points["id"].to_numpy()[order], points["norm"].to_numpy()[order]

    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(floor > 0, floor / (q_norm * p_norm[0]), -1.0) - SLACK
        shortest = np.where(floor > 0, floor / q_norm, 0.0) * (1 - SLACK)
    found = []
    by_axes = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1.0))
    units = p / np.maximum(p_norm, 1e-300)[:, None] if len(by_axes) else None
    for i in by_axes:
        left = coordinate_survivors(q[i] / q_norm[i], units, cosine[i])
        scores = (p[left] @ q[i])[None, :]
        _, col, score = _best(scores, (p_id[left] == q_id[i])[None, :], p_id[left], floor[i : i + 1], k)
        found.append((np.full(len(col), q_id[i]), p_id[left[col]], score))

    by_length = np.flatnonzero(cosine < COORDINATE_COSINE)
    held = np.searchsorted(-p_norm, -shortest[by_length], side="right")
    by_length = by_length[np.argsort(-held, kind="stable")]
    held = -np.sort(-held)
    step = max(1, PRODUCTS // len(p))
    for begin in range(0, len(by_length), step):
        some, n = by_length[begin : begin + step], held[begin]
        own = q_id[some][:, None] == p_id[None, :n]
        row, col, score = _best(q[some] @ p[:n].T, own, p_id[:n], floor[some], k)
        found.append((q_id[some][row], p_id[col], score))
    if not found:
        return FOUND.empty_table()
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], schema=FOUND)


def _meet(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """All queries of each ``block`` against all points of each ``class`` they share."""
    return (
        arrow_tasks(queries).groupBy("block", "class")
        .cogroup(points.groupBy("block", "class"))
        .applyInArrow(lambda q, p: search_class(q, p, k), "query_id long, vec_id long, score long")
    )


def top_products(queries: DataFrame, points: DataFrame, k: int = 10) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the k greatest inner products of each query.

    Both inputs come from ``integer_vectors``. A point with the query's own id
    is no candidate; equal scores go to the smaller id; a query with fewer than
    k candidates gets all, and an empty table gives no rows. Scores are exact
    as long as they fit 64 bits.
    """
    lengths = value_classes(points, "norm")
    placed = staged(points.withColumn("class", lengths.of(F.col("norm"), F.col("id"))), "length-classes")

    longest = lengths.count - 1
    some = value_classes(queries, "norm", least=1)
    begun = queries.select(
        "id", "v", "norm", F.lit(NO_FLOOR).alias("floor"),
        some.of(F.col("norm"), F.col("id")).alias("block"), F.lit(longest).alias("class"),
    )
    top = placed.where(F.col("class") == longest)
    blocks = F.explode(F.sequence(F.lit(0), F.lit(some.count - 1)))
    start = staged(_meet(begun, top.select("id", "v", "norm", "class", blocks.alias("block")), k), "longest")

    floors = first_of_each(start, ["query_id"], k, "vec_id").where(F.col("rank") == k)
    floor = F.coalesce("score", F.lit(NO_FLOOR))
    least = F.when((floor > 0) & (F.col("norm") > 0), floor / F.col("norm") * (1 - SLACK)).otherwise(0.0)
    known = staged(
        queries.join(floors.select(F.col("query_id").alias("id"), "score"), "id", "left")
        .select("id", "v", "norm", floor.alias("floor"), least.alias("least")),
        "query-floors",
    )
    needs = value_classes(known, "least", least=1)
    rest = _rest(known, placed.where(F.col("class") < longest), lengths, needs, k)
    best = first_of_each(start.unionByName(rest), ["query_id"], k, "vec_id")
    return best.select("query_id", "rank", "vec_id", "score")


def _rest(queries: DataFrame, points: DataFrame, lengths: Classes, needs: Classes, k: int) -> DataFrame:
    """Queries against the classes long enough for them, points against the blocks in their reach."""
    block = needs.of(F.col("least"), F.col("id"))
    asked = queries.select(
        "id", "v", "norm", "floor", block.alias("block"),
        F.explode(lengths.from_value(F.col("least"))).alias("class"),
    ).where(F.col("class") < lengths.count - 1)
    offered = points.select(
        "id", "v", "norm", "class", F.explode(needs.to_value(F.col("norm"))).alias("block")
    )
    return _meet(asked, offered, k)


def nearest_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten greatest inner products of every hundredth vector with all others.

    Components are ``floor(1024 * x)``, so scores are whole numbers.
    """
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 1024)
    return top_products(vectors.where(F.col("id") % 100 == 0), vectors, k=10)
