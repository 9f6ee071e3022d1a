"""Removal of long byte strings that occur more than once in the corpus.

The method is prefix doubling over a sparse set of suffixes. Each stretch of
``SPAN`` bytes picks the place in it with the smallest hash, so two equal
stretches pick the same place. Spark ranks these places by the bytes around
them at growing lengths and drops those whose rank is unique. The stretches
around the places left are compared in cells first, and one by one only in
cells that repeat in part.

Ranks are hashes of byte ranges: equal strings, and no others for all
practical purposes, have equal ranks on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import read_documents, staged, text_key, text_or_empty
from quarry.llm.hashing import range_hash, running_hash, slices, text_bytes
from quarry.session import arrow_tasks

SPAN = 400
#: Length of the strings whose hash picks a place, and of the half that is ranked next.
SEED, HALF = 32, 200
#: How far before its picked place a stretch can start, and how many starts are compared at once.
REACH, CELL = SPAN - SEED, 16
SLICE_BYTES = 2 << 20

_KEY = "key struct<a: bigint, b: bigint>"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def picked_places(sums: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring stretches that pick one place: first, last, place and text."""
    total = len(sums) - 1
    if total < SPAN:
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(total - SEED + 1)
    bits = int(total).bit_length()
    seeds = range_hash(sums, at, at + SEED) >> np.uint64(bits)
    # The place in the low bits: among equal hashes the first one is picked.
    least = window_minima((seeds << np.uint64(bits)) | at.astype(np.uint64), SPAN - SEED + 1)
    place = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    sizes = np.maximum(np.diff(bounds) - SPAN + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[text]
    place = place[start]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last], place[first], text[first]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranks of each picked place: of the half behind it, before it, and of all its stretches."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for begin, end in slices(bounds, SLICE_BYTES):
            own = bounds[begin : end + 1] - bounds[begin]
            sums = running_hash(data[bounds[begin] : bounds[end]])
            first, last, place, text = picked_places(sums, own)
            if not len(first):
                continue
            low, high = own[text], own[text + 1]
            after, before = place + HALF <= high, place + SEED - HALF >= low
            right = range_hash(sums, place, np.minimum(place + HALF, high)).view(np.int64)
            left = range_hash(sums, np.maximum(place + SEED - HALF, low), place + SEED).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(text + begin)),
                    pa.array(first - low),
                    pa.array(last - low),
                    pa.array(place - low),
                    pa.array(right, mask=~after),
                    pa.array(left, mask=~before),
                    pa.array(range_hash(sums, first, last + SPAN).view(np.int64)),
                ],
                ["key", "first", "last", "place", "right", "left", "all"],
            )


def _cells(width: int) -> callable:
    """Cut runs of stretches into cells of ``width`` starts, counted from the picked place.

    Equal stretches lie in cells of the same number. ``core`` ranks the bytes that all
    stretches of a cell share, ``whole`` those that any of them covers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for begin, end in slices(bounds, SLICE_BYTES):
                sums = running_hash(data[bounds[begin] : bounds[end]])
                runs = batch.column("runs").slice(begin, end - begin)
                text = np.repeat(np.arange(begin, end), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
                place, low, high = (column.to_numpy() for column in runs.flatten().flatten())
                number = (low + REACH) // width
                count = (high + REACH) // width - number + 1
                run = np.repeat(np.arange(len(place)), count)
                number = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + number[run]
                text, place, low, high = text[run], place[run], low[run], high[run]
                left = number * width - REACH
                right = np.minimum(left + width - 1, 0)
                begins, ends = bounds[text] - bounds[begin], bounds[text + 1] - bounds[begin]
                first, last = begins + place + left, begins + place + right
                inside = (first >= begins) & (last + SPAN <= ends)
                whole = range_hash(sums, np.maximum(first, begins), np.minimum(last + SPAN, ends))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array(text)),
                        pa.array(place),
                        pa.array(np.maximum(low, left)),
                        pa.array(np.minimum(high, right)),
                        pa.array(left),
                        pa.array(right),
                        pa.array(range_hash(sums, last, first + SPAN).view(np.int64)),
                        pa.array(whole.view(np.int64), mask=~inside),
                    ],
                    ["key", "place", "low", "high", "left", "right", "core", "whole"],
                )

    return cut


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated bytes, and what was removed."""
    for batch in batches:
        out = []
        runs, copied = batch.column("runs"), batch.column("copied").to_pylist()
        for row in range(batch.num_rows):
            data, _ = text_bytes(batch.column("text").slice(row, 1))
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            if copied[row] and len(data) >= SPAN:
                edge[0] = 1
            elif runs[row].is_valid:
                first, last = (column.to_numpy() for column in runs[row].values.flatten())
                np.add.at(edge, first, 1)
                np.add.at(edge, last + SPAN, -1)
            gone = np.cumsum(edge[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
            out.append((len(data), int(gone.sum()), turns.reshape(-1, 2).tolist(), data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([o[0] for o in out], pa.int64()),
                pa.array([o[1] for o in out], pa.int64()),
                pa.array([o[2] for o in out], pa.list_(pa.list_(pa.int64()))),
                pa.array([o[3] for o in out], pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def _repeated(df: DataFrame, column: str, name: str) -> DataFrame:
    """The values of ``column`` that occur at least twice, marked by a column ``name``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return staged(counts.where("n > 1").select(column, F.lit(True).alias(name)), "repeats-ranks")


def _repeated_cells(cells: DataFrame, column: str, name: str) -> DataFrame:
    """Like ``_repeated``, but cells of two places that cover the same bytes count once."""
    spot = F.xxhash64("key", F.col("place") + F.col("left"))
    spots = cells.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(spot).alias("one"), F.max(spot).alias("other"))
    return staged(spots.where("one <> other").select(column, F.lit(True).alias(name)), "repeats-ranks")


def _compare(texts: DataFrame, open_runs: DataFrame, width: int) -> DataFrame:
    """The cells of ``open_runs`` (``key``, ``place``, ``low``, ``high``) that may repeat.

    ``same_whole`` marks those all of whose stretches do.
    """
    runs = staged(
        open_runs.groupBy("key").agg(F.collect_list(F.struct("place", "low", "high")).alias("runs")), "repeats-open"
    )
    cells = staged(
        texts.join(runs, "key")
        .dropDuplicates(["key"])
        .select("key", "text", "runs")
        .mapInArrow(
            _cells(width),
            f"{_KEY}, place long, low long, high long, left long, right long, core long, whole long",
        ),
        "repeats-cells",
    )
    whole = cells.join(_repeated_cells(cells, "whole", "same_whole"), "whole", "left" if width > 1 else "inner")
    return whole.join(_repeated_cells(cells, "core", "same_core"), "core") if width > 1 else whole


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a ``SPAN``-byte string found at two places or more.

    All texts are judged as given, not by what is left of others. Returns per
    document ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (start, end)
    and the ``kept`` bytes, which may end inside a character. A null text is empty.
    Repeated rows count as places of their own and so remove each other.
    """
    texts = arrow_tasks(docs).select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("key", text_key(F.col("text")))
    # Copies of a whole text repeat all of it; one of them stands for all below.
    copies = staged(texts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "repeats-copies")
    places = texts.where(F.octet_length("text") >= SPAN).select("key", "text").mapInArrow(
        _places, f"{_KEY}, first long, last long, place long, right long, left long, all long"
    )
    once = staged(places.groupBy("key", "first", "last", "place", "right", "left", "all").count().drop("count"), "repeats-places")
    # A stretch reaches HALF bytes to one side of its place at least.
    ranked = once
    for column in ("right", "left", "all"):
        ranked = ranked.join(_repeated(once, column, f"same_{column}"), column, "left")
    ranked = staged(
        ranked.where("same_right or same_left")
        .select(
            "key",
            # Stretches whose own half is unique cannot repeat.
            F.when(F.col("same_all") | F.col("same_left"), F.col("first"))
            .otherwise(F.greatest("first", F.col("place") - HALF))
            .alias("first"),
            F.when(F.col("same_all") | F.col("same_right"), F.col("last"))
            .otherwise(F.least("last", F.col("place") + (SEED - HALF)))
            .alias("last"),
            "place",
            "all",
            F.coalesce("same_all", F.lit(False)).alias("whole"),
        )
        .where("first <= last"),
        "repeats-ranked",
    )
    # Of runs that repeat as a whole, one of each kind is compared with the others.
    whole = ranked.where("whole")
    place = F.struct("key", "place", "first", "last")
    open_runs = (
        ranked.where("not whole")
        .select("key", "place", "first", "last")
        .unionByName(whole.groupBy("all").agg(F.min(place).alias("r")).select("r.*"))
        .select("key", "place", (F.col("first") - F.col("place")).alias("low"), (F.col("last") - F.col("place")).alias("high"))
    )
    cells = staged(_compare(texts, open_runs, CELL), "repeats-compared")
    # So it is with cells; those that repeat in part are compared stretch by stretch.
    place = F.struct("key", "place", F.col("left").alias("low"), F.col("right").alias("high"))
    open_cells = (
        cells.where("same_whole is null")
        .select("key", "place", "low", "high")
        .unionByName(cells.where("same_whole").groupBy("whole").agg(F.min(place).alias("r")).select("r.*"))
    )
    found = whole.select("key", "first", "last")
    for same in (cells.where("same_whole"), _compare(texts, open_cells, 1)):
        found = found.unionByName(same.selectExpr("key", "place + left as first", "place + right as last"))
    found = (
        found.groupBy("key")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .join(copies.select("key", F.lit(True).alias("copied")), "key", "full")
    )
    kind = dict(docs.dtypes)["doc_id"]
    return (
        texts.join(staged(found, "repeats-found"), "key", "left")
        .select("doc_id", "text", "runs", "copied")
        .mapInArrow(
            _cut, f"doc_id {kind}, n_bytes long, n_removed long, spans array<array<long>>, kept binary"
        )
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without repeated passages, by digest."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
