"""Exact order statistics without a global sort.

An unpartitioned window or an exact ``percentile`` aggregate puts every row
(or every distinct value) into one task. Instead, values are cut into ranges
at approximate quantiles, ranges are counted in parallel, and only the range
holding a wanted rank is refined further, until it holds few enough distinct
values to read. Every pass moves only bounded summaries to the driver: at
most ``buckets`` range counts, or at most ``collect_limit`` (value, count)
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame,
    col: str,
    ranks: Callable[[int], Sequence[int]],
    buckets: int = 1024,
    collect_limit: int = 100_000,
) -> tuple[int, dict[int, float]]:
    """Values at 0-based ascending ranks of the non-null, non-NaN ``col``.

    ``ranks`` receives the value count n and returns the ranks wanted.
    Returns n and a map from each rank in range to its value; equal values
    occupy consecutive ranks.
    """
    values = df.select(F.col(col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    n = values.count()
    wanted = sorted({r for r in ranks(n) if 0 <= r < n})
    out: dict[int, float] = {}
    if wanted:
        _select(values, wanted, 0, out, buckets, collect_limit)
    return n, out


def _select(sub, wanted, base, out, buckets, collect_limit):
    grouped = sub.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    if grouped.limit(collect_limit + 1).count() <= collect_limit:
        cum = base
        rows = sorted(grouped.collect(), key=lambda r: r.v)
        targets = iter(wanted)
        target = next(targets, None)
        for r in rows:
            while target is not None and cum <= target < cum + r.c:
                out[target] = r.v
                target = next(targets, None)
            cum += r.c
        return
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(sub.approxQuantile("v", probs, 0.25 / buckets)))
    edges = [float("-inf")] + cuts + [float("inf")]
    # Range index of each value: the number of cut points at or below it.
    from pyspark.ml.feature import Bucketizer

    bucketed = Bucketizer(splits=edges, inputCol="v", outputCol="b").transform(sub)
    counts = sorted(
        (int(r.b), r.c)
        for r in bucketed.groupBy("b").agg(F.count(F.lit(1)).alias("c")).collect()
    )
    cum = base
    for b, c in counts:
        inside = [t for t in wanted if cum <= t < cum + c]
        if inside:
            lo, hi = edges[b], edges[b + 1]
            part = sub.filter((F.col("v") >= lo) & (F.col("v") < hi))
            _select(part, inside, cum, out, buckets, collect_limit)
        cum += c


def exact_median(df: DataFrame, col: str) -> float | None:
    """Median of a column: the mean of the two middle values when the count is even."""
    n, vals = values_at_ranks(df, col, lambda n: [(n - 1) // 2, n // 2])
    if n == 0:
        return None
    return (vals[(n - 1) // 2] + vals[n // 2]) / 2.0


def rank_within(
    df: DataFrame, partition: list[str], order: str, block_size: int = 4096
) -> DataFrame:
    """Add ``_rank``, the 0-based position of each row by ``order`` within ``partition``.

    ``order`` is an integer key. Rows are cut into blocks of ``block_size``
    consecutive key values; blocks are counted, each block's offset is the
    total of earlier blocks of its partition (a window over the small table
    of block counts), and a row's rank is its offset plus its position in its
    block. A partition holding a large share of all rows is ranked by many
    tasks, one per block, instead of one.
    """
    from pyspark.sql.window import Window

    from quarry.operators.joins import broadcast_if_small

    from quarry.session import cut_lineage

    # Counted and then ranked: materialise the input once for both passes.
    blocked = cut_lineage(df.withColumn("_blk", F.floor(F.col(order) / block_size)))
    counts = blocked.groupBy(*partition, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *partition, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    inner = Window.partitionBy(*partition, "_blk").orderBy(order)
    return (
        blocked.join(broadcast_if_small(offsets), [*partition, "_blk"])
        .withColumn("_rank", F.col("_off") + F.row_number().over(inner) - 1)
        .drop("_blk", "_off")
    )
