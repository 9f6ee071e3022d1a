"""Whole-number vectors, and their grouping into bounded classes, for exact searches."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import staged

#: Most rows of a class, about; 8 MB of 64 components.
CLASS_ROWS = 16_384
#: Small tables are cut into about this many classes all the same, to keep all cores busy.
#: Queries are not: every block of them needs its own copy of the rows it searches.
LEAST_CLASSES = 32
#: Most cuts between values. Classes with more rows than CLASS_ROWS are split by row id.
MAX_CUTS = 256


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int, *carried: str) -> DataFrame:
    """(``id``, ``v``, ``norm``, carried columns): components are ``floor(scale * x)``.

    Rows take no part if the key or the vector is null, or a component is null
    or not finite. A key stands for one row: of several, the greatest vector.
    Shorter vectors are filled up with zeros. The result is written to the
    shared folder, as searches read it more than once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf))
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    kept = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
    one = kept.groupBy(F.col(key).alias("id")).agg(
        F.max(F.struct(scaled.alias("v"), *carried)).alias("row")
    )
    out = staged(one.select("id", "row.*"), "integer-vectors")
    widths = out.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if widths[0] != widths[1]:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(widths[1]) - F.size("v"))
        out = out.withColumn("v", F.concat("v", zeros))
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return out.withColumn("norm", F.sqrt(squares))


@dataclass(frozen=True)
class Classes:
    """Numbered classes of neighbouring values, in rising order.

    ``cuts`` are the values at which new runs begin; a run of many rows makes
    several classes, ``first[i]`` to ``first[i + 1] - 1``.
    """

    cuts: list[float]
    first: list[int]

    @property
    def count(self) -> int:
        return self.first[-1]

    def _run(self, value: Column) -> Column:
        if not self.cuts:
            return F.lit(0)
        return F.size(F.filter(F.lit(self.cuts), lambda cut: cut <= value))

    def _first(self, run: Column) -> Column:
        return F.element_at(F.lit(self.first), run + 1)

    def of(self, value: Column, key: Column) -> Column:
        """The class of a row."""
        run = self._run(value)
        width = self._first(run + 1) - self._first(run)
        return (self._first(run) + F.pmod(F.xxhash64(key), width)).cast("int")

    def from_value(self, value: Column) -> Column:
        """All classes that may hold this value or more."""
        return F.sequence(self._first(self._run(value)), F.lit(self.count - 1))

    def to_value(self, value: Column) -> Column:
        """All classes that may hold this value or less."""
        return F.sequence(F.lit(0), self._first(self._run(value) + 1) - 1)


def value_classes(rows: DataFrame, value: str, least: int = LEAST_CLASSES) -> Classes:
    """Classes of about equal size, at most about ``CLASS_ROWS``, whatever rows share a value."""
    n = rows.count()
    size = min(CLASS_ROWS, max(1, n // least))
    runs = min(MAX_CUTS, math.ceil(n / size)) if n else 1
    cuts: list[float] = []
    if runs > 1:
        shares = [i / runs for i in range(1, runs)]
        found = rows.agg(F.percentile_approx(F.col(value).cast("double"), shares, 20 * runs)).first()[0]
        cuts = sorted(set(found))
    run = Classes(cuts, [])._run(F.col(value).cast("double"))
    held = dict(rows.groupBy(run.alias("run")).count().collect())
    first = [0]
    for i in range(len(cuts) + 1):
        first.append(first[-1] + max(1, math.ceil(held.get(i, 0) / (1.5 * size))))
    return Classes(cuts, first)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists of whole numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def exact_floats(*parts: np.ndarray) -> bool:
    """Whether products of any two rows of ``parts`` are exact in 64-bit floats."""
    largest = [float(np.abs(p.astype(np.float64)).max(initial=0.0)) for p in parts]
    return max(largest) ** 2 * max(p.shape[1] for p in parts) < 2.0**53


def first_of_each(frame: DataFrame, keys: list[str], n: int, ties: str) -> DataFrame:
    """The ``n`` highest scores of each key with their ``rank``; equal scores by ``ties``."""
    from pyspark.sql.window import Window

    order = Window.partitionBy(*keys).orderBy(F.desc("score"), ties)
    return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
