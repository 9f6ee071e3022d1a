"""Near-duplicate classes by a Jaccard join over five-word shingles.

Candidates meet in groups; inside a group a signature tree finds the links.
Its leaves are documents, its nodes hold the OR of the bitmaps below them and
the range of set sizes. Two nodes are followed together only while their
bitmaps and sizes still allow enough common shingles for some pair below.

Groups come from banded min-hash signatures: two sets at the threshold share
no band with a probability below 1e-8, and more similar ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.expressions import read_documents, staged
from quarry.llm.hashing import (
    BLANK_BYTES,
    byte_set,
    lower_bytes,
    mix,
    range_hash,
    running_hash,
    slices,
    text_bytes,
    word_bounds,
)
from quarry.operators.joins import broadcast_if_small
from quarry.session import arrow_tasks

SHINGLE_WORDS = 5
#: Least similarity, in percent.
THRESHOLD = 75
BANDS, BAND_ROWS = 50, 4
#: Documents compared in one task at a time. Larger groups are split, see ``link_sets``.
BLOCK_SETS = 512
#: What blocks hold of each member besides its tokens.
MEMBER = ("node", "root", "side")
BITS = 2048
FANOUT = 8
#: Node pairs opened at once.
PORTION = 2048
#: Rows up to which the keys of bands and groups are broadcast; 16 bytes each.
MAX_BROADCAST = 1_000_000

_MULTIPLIERS = np.random.default_rng(75).integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_BLANK = byte_set(BLANK_BYTES)


def shingle_hashes(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit shingle hashes of each text, sorted within it, and their bounds."""
    start, stop, first = word_bounds(part, bounds, _BLANK)
    words = range_hash(running_hash(part), start, stop)
    counts = np.diff(first)
    shingles = np.maximum(np.minimum(counts, 1), counts - SHINGLE_WORDS + 1)
    text = np.repeat(np.arange(len(counts)), shingles)
    at = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    width = np.minimum(counts, SHINGLE_WORDS)[text]
    hashes = width.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < width
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        hashes = np.where(inside, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word), hashes)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``node``, ``tokens``, ``bands``) per document.

    ``node`` is a 128-bit key of the whole set (null for an empty one), ``tokens``
    holds 32 bits of each shingle's hash and ``bands`` the min-hash band keys.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for begin, end in slices(bounds):
                part = lower_bytes()[data[bounds[begin] : bounds[end]]]
                hashes, first = shingle_hashes(part, bounds[begin : end + 1] - bounds[begin])
                size = np.diff(first)
                full = np.flatnonzero(size)
                keys, bands = [None] * len(size), [None] * len(size)
                tokens = (hashes >> np.uint64(32)).astype(np.uint32)
                if len(full):
                    at = first[:-1][full]
                    pair = np.stack(
                        [np.add.reduceat(hashes, at), np.add.reduceat(mix(hashes + np.uint64(1)), at)], 1
                    )
                    own = np.zeros((len(full), BANDS), dtype=np.uint64)
                    for k, by in enumerate(_MULTIPLIERS):
                        least = np.minimum.reduceat(tokens * by, at).astype(np.uint64)
                        own[:, k // BAND_ROWS] = mix(own[:, k // BAND_ROWS] + least + np.uint64(k))
                    for row, i in enumerate(full):
                        keys[i], bands[i] = pair[row].tobytes(), own[row].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(begin, end - begin),
                        pa.array(size.astype(np.int64)),
                        pa.array(keys, pa.binary()),
                        pa.array([tokens[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "node", "tokens", "bands"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return (
        arrow_tasks(docs)
        .select("doc_id", "text")
        .mapInArrow(
            extract, f"doc_id {kind}, n_shingles long, node binary, tokens binary, bands array<long>"
        )
    )


def similar(a: np.ndarray, b: np.ndarray, threshold: int = THRESHOLD) -> bool:
    """Whether two sorted sets reach the threshold."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < threshold * len(large):
        return False
    found = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[found] == small).sum())
    return 100 * both >= threshold * (len(a) + len(b) - both)


class SignatureTree:
    """Levels of nodes over documents: OR-combined bitmaps, size ranges and slack.

    A document's slack is the number of its shingles that share a bit with
    another of its own; so many more may be common than common bits show.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS), dtype=bool)
        bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % BITS] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        slack = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, slack)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, slack = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(slack, at),
                )
            )

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, threshold: int) -> np.ndarray:
        maps, low, high, slack = self.levels[level]
        fits = (100 * high[a] >= threshold * low[b]) & (100 * high[b] >= threshold * low[a])
        most = np.bitwise_count(maps[a] & maps[b]).sum(axis=1) + np.minimum(slack[a], slack[b])
        return fits & ((100 + threshold) * most >= threshold * (low[a] + low[b]))

    def pairs(self, threshold: int = THRESHOLD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Document pairs (a < b) left by following node pairs from the root down.

        Pairs come in portions, so memory stays bounded however many there are.
        """
        child = np.arange(FANOUT)
        open_pairs = [(len(self.levels) - 1, np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))]
        while open_pairs:
            level, a, b = open_pairs.pop()
            if level == 0:
                yield a[a < b], b[a < b]
                continue
            if len(a) > PORTION:
                open_pairs.append((level, a[PORTION:], b[PORTION:]))
                a, b = a[:PORTION], b[:PORTION]
            level -= 1
            a = np.repeat(a, FANOUT**2) * FANOUT + np.tile(np.repeat(child, FANOUT), len(a))
            b = np.repeat(b, FANOUT**2) * FANOUT + np.tile(np.tile(child, FANOUT), len(b))
            real = (a <= b) & (b < len(self.levels[level][0]))
            a, b = a[real], b[real]
            keep = self._possible(level, a, b, threshold)
            open_pairs.append((level, a[keep], b[keep]))


def tree_links(
    sets: list[np.ndarray],
    threshold: int = THRESHOLD,
    known: np.ndarray | None = None,
    side: np.ndarray | None = None,
) -> list[tuple[int, int]]:
    """(document, first of its component) for documents connected through similar pairs.

    Pairs inside one component are not compared again: each pass compares, for
    every document, one pair that could still join two components. ``known``
    numbers the components found before. Documents on the same ``side`` are not
    compared, unless it is 0.
    """
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    part = np.arange(len(sets)) if known is None else known[order]
    side = np.zeros(len(sets), dtype=np.int64) if side is None else side[order]
    for a, b in SignatureTree([sets[i] for i in order]).pairs(threshold):
        apart = (part[a] != part[b]) & ((side[a] == 0) | (side[a] != side[b]))
        a, b = a[apart], b[apart]
        while len(a):
            _, one = np.unique(b, return_index=True)
            for i, j in zip(a[one].tolist(), b[one].tolist()):
                if part[i] != part[j] and similar(sets[order[i]], sets[order[j]], threshold):
                    part[part == part[j]] = part[i]
            left = np.ones(len(a), dtype=bool)
            left[one] = False
            left &= part[a] != part[b]
            a, b = a[left], b[left]
    first: dict[int, int] = {}
    of_set = sorted(zip(order, part.tolist()))
    return [(i, first[p]) for i, p in of_set if first.setdefault(p, i) != i]


def _block_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each block; a block's rows come one after the other."""

    def solve(rows: list) -> pd.DataFrame:
        own = {node: rest for node, *rest in rows}
        names = sorted(own)
        if len(names) < 2:
            return pd.DataFrame({"a": [], "b": []})
        tokens, roots, side = zip(*[own[n] for n in names])
        sets = [np.sort(np.frombuffer(t, np.uint32)) for t in tokens]
        number = {root: k for k, root in enumerate(dict.fromkeys(roots))}
        links = tree_links(sets, known=np.array([number[root] for root in roots]), side=np.array(side))
        new = sorted({(roots[i], roots[j]) for i, j in links if roots[i] != roots[j]})
        return pd.DataFrame({"a": [a for a, _ in new], "b": [b for _, b in new]})

    current, rows = None, []
    for frame in frames:
        out = []
        for pivot, block, *row in frame[["pivot", "block", *MEMBER, "tokens"]].itertuples(index=False, name=None):
            if (pivot, block) != current:
                out.append(solve(rows))
                current, rows = (pivot, block), []
            node, root, side, tokens = row
            rows.append((node, tokens, root, side))
        yield pd.concat(out) if out else pd.DataFrame({"a": [], "b": []})
    yield solve(rows)


def _solve_blocks(members: DataFrame, tokens: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between roots within the blocks (``pivot``, ``block``).

    Members have a ``node``, the ``root`` of its component so far and a ``side``,
    see ``tree_links``.
    """
    full = staged(members.join(tokens, "node"), "similar-blocks")
    dealt = full.select("pivot", "block", *MEMBER, "tokens").repartition("pivot", "block")
    return staged(
        dealt.sortWithinPartitions("pivot", "block").mapInPandas(_block_links, "a binary, b binary"),
        "similar-links",
    )


def pair_blocks(members: DataFrame) -> DataFrame:
    """Blocks in which every member outside the pivot's component meets all others once.

    ``members`` has ``pivot``, ``node``, ``root`` and ``own``, the pivot's root. The
    members outside and those inside are dealt into portions; each pair of
    portions with one outside is a block, so no block grows with its group.
    """
    outside = F.col("root") != F.col("own")
    portions = members.groupBy("pivot").agg(
        F.ceil(F.count_if(outside) / BLOCK_SETS).alias("out"),
        F.ceil(F.count_if(~outside) / BLOCK_SETS).alias("in"),
    )
    every, name = F.col("out") + F.col("in"), F.xxhash64("node")
    own = F.when(outside, F.pmod(name, "out")).otherwise(F.col("out") + F.pmod(name, "in"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.when(outside, every).otherwise(F.col("out")) - 1))
    dealt = members.join(staged(portions.where("out > 0"), "similar-portions"), "pivot")
    return dealt.withColumn("portion", own).withColumn("met", met).select(
        "pivot",
        (F.least("portion", "met") * every + F.greatest("portion", "met")).alias("block"),
        "node",
        "root",
        F.signum(F.col("portion") - F.col("met")).cast("int").alias("side"),
    )


def link_sets(sets: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every set that is linked with a smaller-named one.

    All sets with a common band meet in the group of that band's smallest
    member, its pivot. First every set is compared in one of its groups, split
    into blocks that all hold the pivot. Groups whose members are then not yet
    one component are compared again as a whole, in the blocks of
    ``pair_blocks``. So no pair that shares a band is left out, whatever the size
    of its group.
    """
    # Bands are matched by 64 bits of the key: a chance match only adds a comparison.
    short = F.xxhash64("node").alias("short")
    rows = sets.where("node is not null").select(short, F.explode("bands").alias("band"))
    bands = rows.groupBy("band").agg(F.min("short").alias("pivot"), F.max("short").alias("other"))
    shared = staged(bands.where("pivot <> other").select("band", "pivot"), "similar-bands")
    pairs = staged(
        rows.join(broadcast_if_small(shared, MAX_BROADCAST), "band").select("pivot", "short").distinct(),
        "similar-pairs",
    )
    wanted = staged(pairs.select("short").distinct(), "similar-wanted")
    tokens = staged(
        sets.where("node is not null")
        .withColumn("short", short)
        .join(broadcast_if_small(wanted, MAX_BROADCAST), "short")
        .groupBy("node", "short")
        .agg(F.first("tokens").alias("tokens")),
        "similar-tokens",
    )
    groups = staged(pairs.join(tokens.select("short", "node"), "short"), "similar-groups")
    pivot_nodes = groups.where("pivot = short").select("pivot", "node")
    tokens = tokens.drop("short")

    def with_pivots(members: DataFrame) -> DataFrame:
        pivots = members.select("pivot", "block").distinct().join(pivot_nodes, "pivot")
        both = members.select("pivot", "block", "node").unionByName(pivots).distinct()
        return both.withColumns({"root": F.col("node"), "side": F.lit(0)})

    sizes = groups.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    sizes = staged(sizes, "similar-sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    first = groups.groupBy("node").agg(F.min("pivot").alias("pivot"))
    links = _solve_blocks(with_pivots(first.join(sizes, "pivot").select("pivot", block, "node")), tokens)
    roots = staged(connected_components(links), "similar-roots")

    named = groups.join(roots, "node", "left").select(
        "pivot", "short", "node", F.coalesce("root", "node").alias("root")
    )
    of_pivot = named.where("pivot = short").groupBy("pivot").agg(F.min("root").alias("own"))
    named = staged(named.join(of_pivot, "pivot"), "similar-named")
    open_groups = staged(named.where("root <> own").select("pivot").distinct(), "similar-open")
    more = _solve_blocks(pair_blocks(named.join(open_groups, "pivot")), tokens)
    if more.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def similarity_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text of fewer
    than five words is one shingle; null and empty texts have none and link with
    nothing, and keep their own id. An empty table gives an empty result.
    """
    sets = staged(shingle_sets(docs), "similar-sets")
    roots = staged(link_sets(sets), "similar-classes")
    named = staged(
        sets.join(roots, "node", "left").select(
            "doc_id", "n_shingles", F.coalesce("root", "node").alias("root")
        ),
        "similar-documents",
    )
    least = staged(named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "similar-least")
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return similarity_classes(read_documents(spark, data_dir))
