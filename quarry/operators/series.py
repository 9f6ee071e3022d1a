"""Ordered-series operators that do not put a whole series in one task.

A plain ``lead`` over ``Window.partitionBy(series)`` sorts each series in a
single task, so one very long series (a third of the table) becomes one
straggler. Here each series is cut into blocks (for daily data, a year);
``lead`` runs within (series, block), and the last row of a block takes its
successor from the first row of the next non-empty block, found in a small
table of one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators.joins import broadcast_if_small
from quarry.session import cut_lineage


def with_next_row(
    df: DataFrame,
    series: str,
    order: str,
    cols: Sequence[str],
    block: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add the next row's ``order`` and ``cols`` within each series.

    ``block`` must be non-decreasing in ``order`` within a series. The added
    ``{prefix}{order}`` is NULL only for the last row of a series; the added
    value columns are NULL there too, or when the next row holds NULL.
    """
    nxt = [order, *cols]
    # Both branches below read the input; materialise it once so whatever
    # produced it (typically an aggregation) is not computed twice.
    blocked = cut_lineage(df.withColumn("_blk", block))
    w = Window.partitionBy(series, "_blk").orderBy(order)
    inner = blocked
    for c in nxt:
        inner = inner.withColumn(f"_in_{c}", F.lead(c).over(w))

    heads = blocked.groupBy(series, "_blk").agg(
        F.min_by(F.struct(*[F.col(c) for c in nxt]), F.col(order)).alias("_head")
    )
    # One row per block: fine to order per series, its size is the block count.
    wb = Window.partitionBy(series).orderBy("_blk")
    next_heads = heads.select(
        series, "_blk", F.lead("_head").over(wb).alias("_nh")
    )
    joined = inner.join(broadcast_if_small(next_heads), [series, "_blk"], "left")
    last_in_block = F.col(f"_in_{order}").isNull()
    out = joined
    for c in nxt:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(last_in_block, F.col(f"_nh.{c}")).otherwise(F.col(f"_in_{c}")),
        )
    return out.drop("_blk", "_nh", *[f"_in_{c}" for c in nxt])
