"""Benchmark decontamination by winnowed fingerprints.

Both sides hash every run of five words and keep the smallest hash of each
six neighbouring runs. Ten words in a row span six such runs, so any ten
words that a document shares with a benchmark item leave the same
fingerprint on both sides. Each fingerprint found in the benchmark is extended to
the ten-word windows around it, which are compared whole.

Documents are read once. A bit filter of fixed size holds the benchmark's
fingerprints and windows, so that a row gives only the places that may be hits;
texts and word lists are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import (
    let,
    lower_ascii,
    read_documents,
    split_words,
    staged,
    text_key,
    text_or_empty,
)
from quarry.operators.joins import broadcast_if_small
from quarry.sources.tables import read_table

WINDOW = 10
GRAM = 5
#: Words of 64 bits in a filter: 512 kB. Larger benchmarks let more places through to the join.
FILTER_WORDS = 1 << 16
#: Everything that is not an ASCII digit, a lower-case ASCII letter or beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def _run_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(length)])


def hash_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test on hashes that all of ``hashes`` (one column) pass, and few others."""

    def word(value: Column) -> Column:
        return F.shiftright(value, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")

    def bit(value: Column) -> Column:
        return value.bitwiseAND(F.lit(63)).cast("int")

    value = F.col(hashes.columns[0])
    found = (
        hashes.select(word(value).alias("word"), bit(value).alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .collect()
    )
    words = [0] * FILTER_WORDS
    for row in found:
        words[row["word"]] = row["bits"]
    # One literal that Spark folds into an array once.
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")
    return lambda value: F.getbit(F.get(table, word(value)), bit(value)) == 1


def _fingerprints(words: Column) -> Column:
    """Each stretch of windows with one smallest hash: ``print``, ``first``, ``last``.

    Texts shorter than a window have none.
    """
    width = WINDOW - GRAM + 1

    def least(grams: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(grams) - width),
            lambda i: F.least(*[F.get(grams, i + k) for k in range(width)]),
        )

    def stretches(prints: Column) -> Column:
        firsts = F.filter(
            F.sequence(F.lit(0), F.size(prints) - 1),
            lambda i: (i == 0) | (F.get(prints, i) != F.get(prints, F.greatest(i - 1, F.lit(0)))),
        )
        return let(
            firsts,
            lambda starts: F.transform(
                starts,
                lambda i, k: F.struct(
                    F.get(prints, i).alias("print"),
                    i.alias("first"),
                    (F.coalesce(F.get(starts, k + 1), F.size(prints)) - 1).alias("last"),
                ),
            ),
        )

    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM), lambda i: _run_hash(words, i, GRAM)
    )
    return F.when(F.size(words) >= WINDOW, let(let(grams, least), stretches))


def _item_windows(items: DataFrame) -> DataFrame:
    """(``item_id``, ``size``, ``window``): each item's distinct windows, by hash."""
    texts = items.select("item_id", _words(text_or_empty()).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    long = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: _run_hash(F.col("words"), i, WINDOW),
    )
    short = F.when(F.lit(False), F.lit(0).cast("long"))
    for n in range(1, WINDOW):
        short = F.when(F.size("words") == n, _run_hash(F.col("words"), F.lit(0), n)).otherwise(short)
    windows = F.when(F.size("words") >= WINDOW, long).otherwise(F.array(short))
    return (
        texts.where(F.size("words") > 0)
        .select("item_id", size.alias("size"), F.explode(windows).alias("window"))
        .distinct()
    )


def match_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, how many are hit, and the items found.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A window is ten words in a row of an item; an item of fewer words is one
    window. Every word inside an occurrence of a window is hit. Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` and ``item_ids`` (sorted as
    strings). Null texts have no words; items without words match nothing;
    items without an id count under an empty id. Repeated rows each keep their
    own result, because hits are kept by text.
    """
    windows = staged(_item_windows(items), "benchmark-windows")
    prints = (
        items.select(_words(text_or_empty()).alias("words"))
        .select(F.explode(_fingerprints(F.col("words"))).alias("p"))
        .select("p.print")
    )
    known_print, known_window = hash_filter(prints), hash_filter(windows.select("window"))
    # At most nine numbers: the lengths of items shorter than a window.
    short = [r[0] for r in windows.where(F.col("size") < WINDOW).select("size").distinct().collect()]

    def places(words: Column) -> Column:
        near = F.filter(_fingerprints(words), lambda s: known_print(s["print"]))
        starts = F.flatten(F.transform(near, lambda s: F.sequence(s["first"], s["last"])))
        found = [_window_places(words, F.coalesce(starts, F.array().cast("array<int>")), WINDOW)]
        for size in sorted(short):
            every = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
            found.append(_window_places(words, F.coalesce(every, F.array().cast("array<int>")), size))
        return F.filter(F.concat(*found), lambda w: known_window(w["window"]))

    text = docs.select("doc_id", text_or_empty().alias("text"))
    texts = staged(
        text.select(
            "doc_id",
            text_key(F.col("text")).alias("key"),
            let(
                _words(F.col("text")),
                lambda w: F.struct(F.size(w).cast("long").alias("n_words"), places(w).alias("places")),
            ).alias("found"),
        ).select("doc_id", "key", "found.*"),
        "benchmark-places",
    )
    hits = (
        texts.where(F.size("places") > 0)
        .select("key", F.explode("places").alias("p"))
        .select("key", "p.*")
        .join(broadcast_if_small(windows.select("window", "size").distinct()), ["window", "size"])
        .distinct()
    )
    hits = staged(hits, "benchmark-places-hit")

    starts = hits.groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("start", "size"))).alias("at")
    )
    covered = F.aggregate(
        "at",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, w: F.struct(
            F.greatest(acc["end"], w["start"] + w["size"]).alias("end"),
            (
                acc["n"]
                + F.greatest(
                    F.lit(0), w["start"] + w["size"] - F.greatest(acc["end"], w["start"])
                )
            ).alias("n"),
        ),
    )["n"]
    found = (
        hits.select("key", "window", "size")
        .distinct()
        .join(windows, ["window", "size"])
        .groupBy("key")
        .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("ids"))
    )
    per_text = staged(
        starts.select("key", covered.alias("n_hit")).join(found, "key"), "benchmark-hits"
    )
    none = F.array().cast("array<string>")
    return (
        texts.select("doc_id", "key", "n_words")
        .join(per_text, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.array_sort(F.coalesce("ids", none)).alias("item_ids"),
        )
    )


def _window_places(words: Column, starts: Column, size: int) -> Column:
    """``start``, ``window`` and ``size`` of the runs of ``size`` words at ``starts``."""
    return F.transform(
        starts,
        lambda i: F.struct(
            i.alias("start"), _run_hash(words, i, size).alias("window"), F.lit(size).alias("size")
        ),
    )


def benchmark_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in every document."""
    found = match_benchmark(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
