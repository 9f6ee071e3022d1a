"""Phrases whose words keep company more often than their parts would suggest.

Every n-gram gets a Rabin-Karp fingerprint from prefix sums of a polynomial over
its words' hashes. The shuffle adds up fingerprints, not texts, and keeps for
each one a document that holds it. A second checksum shows where one
fingerprint stands for different words; those few are counted again by their
text. Only frequent phrases are ever turned back into words.

A phrase can only be frequent if all its words and word pairs are. Pairs are
therefore counted after single words, and longer phrases after pairs, each time
without the occurrences that a filter of fixed size proves hopeless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.expressions import read_documents, staged, text_or_empty
from quarry.llm.hashing import (
    BASE,
    byte_set,
    lower_bytes,
    mix,
    powers,
    range_hash,
    running_hash,
    slices,
    text_bytes,
    word_bounds,
)
from quarry.session import arrow_tasks

#: Characters that end a piece of text; phrases never cross them.
STOPS = b".,;:!?\n\x0b\x0c\r"
MOST_WORDS = 4
#: Bits of the filter of frequent fingerprints: 8 MB on the driver and in each task. Where
#: more phrases are frequent than it can tell apart, it lets more through; counts stay right.
FILTER_BITS = 1 << 26
SHIFTS = (0, 26)

_STOP = byte_set(STOPS)
_SEPARATOR = byte_set(b" \t" + STOPS)
_CHECKS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class Grams:
    """The words of a slice of lower-cased texts and fingerprints of all their n-grams."""

    def __init__(self, part: np.ndarray, bounds: np.ndarray, langs: np.ndarray, bits: int):
        self.part, self.bits = part, np.uint64(2**bits - 1)
        self.start, self.stop, first = word_bounds(part, bounds, _SEPARATOR)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        self.lang = langs[self.text]
        self.piece = np.concatenate([[0], np.cumsum(_STOP[part])])[self.start] + self.text
        words = mix(range_hash(running_hash(part), self.start, self.stop) ^ self.lang)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_CHECKS[part])])
        checks = mix(sums[self.stop] - sums[self.start])
        self.sums, self.checks = (self._polynomial(x) for x in (words, checks))

    def _polynomial(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=out[1:])
        return out

    def places(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words within one piece.

        The phrase of no words occurs at every word; its count is the language's.
        """
        if not size:
            return np.arange(len(self.start))
        n = max(0, len(self.start) - size + 1)
        return np.flatnonzero(self.piece[:n] == self.piece[size - 1 : size - 1 + n])

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        prints = range_hash(self.sums, at, at + size) if size else mix(self.lang[at])
        return prints & self.bits

    def checksums(self, at: np.ndarray, size: int) -> np.ndarray:
        checks = range_hash(self.checks, at, at + size) if size else self.lang[at]
        return (checks >> np.uint64(33)).astype(np.int32)

    def hopeful(self, size: int, known: np.ndarray | None) -> np.ndarray:
        """Places of phrases all of whose words, or word pairs, pass the filter ``known``."""
        at = self.places(size)
        if known is None:
            return at
        part = min(size - 1, 2)
        passed = np.zeros(len(self.start) + 1, dtype=bool)
        inner = self.places(part)
        passed[inner] = in_filter(known, self.fingerprints(inner, part))
        for k in range(size - part + 1):
            at = at[passed[at + k]]
        return at

    def phrase(self, at: int, size: int) -> str:
        words = zip(self.start[at : at + size], self.stop[at : at + size], strict=True)
        return b" ".join(self.part[a:b].tobytes() for a, b in words).decode()


def read_grams(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[int, int, Grams]]:
    """Ranges of a batch's rows with their n-grams; ``batch`` has ``text`` and ``lang_key``."""
    data, bounds = text_bytes(batch["text"])
    langs = batch["lang_key"].to_numpy(zero_copy_only=False).view(np.uint64)
    for begin, end in slices(bounds):
        part = lower_bytes()[data[bounds[begin] : bounds[end]]]
        yield begin, end, Grams(part, bounds[begin : end + 1] - bounds[begin], langs[begin:end], bits)


def in_filter(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether both bits of each fingerprint are set."""
    passed = np.ones(len(prints), dtype=bool)
    for shift in SHIFTS:
        slot = (prints >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
        passed &= (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return passed


def print_filter(prints: DataFrame, key: str = "fp") -> np.ndarray:
    """A bit array of ``FILTER_BITS`` bits, whatever the number of fingerprints, with two set for each."""
    slots = F.array(*[F.expr(f"shiftright({key}, {shift}) & {FILTER_BITS - 1}") for shift in SHIFTS])
    words = (
        prints.select(F.explode(slots).alias("slot"))
        .groupBy(F.expr("cast(shiftright(slot, 6) as int)").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _grouped(prints: np.ndarray, docs: np.ndarray, checks: np.ndarray) -> list[np.ndarray]:
    """One row per fingerprint: count, least document, least and greatest checksum."""
    order = np.argsort(prints)
    prints = prints[order]
    begin = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else order
    if not len(begin):
        return [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.int32)] * 3
    counts = np.diff(np.append(begin, len(prints)))
    docs, checks = docs[order], checks[order]
    return [
        prints[begin].view(np.int64), counts, np.minimum.reduceat(docs, begin),
        np.minimum.reduceat(checks, begin), np.maximum.reduceat(checks, begin),
    ]


def frequent_prints(
    docs: DataFrame, sizes: list[int], least: int, known: np.ndarray | None, bits: int
) -> DataFrame:
    """(``fp``, ``n``, ``doc``, ``low``, ``high``) of the fingerprints found ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["doc"].to_numpy()
            for begin, end, grams in read_grams(batch, bits):
                for size in sizes:
                    at = grams.hopeful(size, known)
                    rows = _grouped(
                        grams.fingerprints(at, size), keys[begin:end][grams.text[at]],
                        grams.checksums(at, size),
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in rows], names=["fp", "n", "doc", "low", "high"]
                    )

    rows = arrow_tasks(docs).mapInArrow(count, "fp long, n long, doc int, low int, high int")
    sums = rows.groupBy("fp").agg(
        F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    return staged(sums.where(F.col("n") >= least), "frequent-prints")


def _spelled(docs: DataFrame, prints: DataFrame, bits: int) -> DataFrame:
    """(``lang``, ``phrase``, ``size``, ``a``) of fingerprints, read from the document kept for each.

    Documents go by 32 bits of a hash; those that share them may all spell a phrase.
    Documents are not shuffled: a filter of (fingerprint, document) pairs tells
    each task which phrases to spell, and the join then drops what passed by chance.
    """
    known = print_filter(prints, "(fp ^ doc)")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, langs = batch["doc"].to_numpy(), batch["lang"].to_pylist()
            for begin, end, grams in read_grams(batch, bits):
                docs_of_words = keys[begin:end][grams.text].astype(np.int64).view(np.uint64)
                rows = []
                for size in range(MOST_WORDS + 1):
                    at = grams.places(size)
                    pairs = grams.fingerprints(at, size) ^ docs_of_words[at]
                    at = at[in_filter(known, pairs)]
                    checks = grams.checksums(at, size)
                    pairs = mix(grams.fingerprints(at, size) ^ docs_of_words[at]) ^ checks.astype(np.uint64)
                    once = np.unique(pairs, return_index=True)[1]
                    at, checks = at[once], checks[once].tolist()
                    prints = grams.fingerprints(at, size).view(np.int64).tolist()
                    places = keys[begin:end][grams.text[at]].tolist()
                    rows += [
                        (langs[begin + grams.text[w]], grams.phrase(w, size), size, *found)
                        for w, *found in zip(at, prints, places, checks, strict=True)
                    ]
                yield _batch(rows, [*TYPES[:3], pa.int64(), pa.int32(), pa.int32()], [*names, "fp", "doc", "low"])

    names = ["lang", "phrase", "size"]
    fields = "lang string, phrase string, size int, fp long, doc int, low int"
    rows = arrow_tasks(docs).mapInArrow(spell, fields).distinct()
    counts = prints.select("fp", "doc", "low", F.col("n").alias("a"))
    return rows.join(counts, ["fp", "doc", "low"]).select(*names, "a")


TYPES = [pa.string(), pa.string(), pa.int32(), pa.int64()]


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
    )


def _recounted(docs: DataFrame, clashing: DataFrame, least: int, bits: int) -> DataFrame:
    """Phrases of fingerprints that stand for several texts, counted by text."""
    known = print_filter(clashing)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for begin, _, grams in read_grams(batch, bits):
                rows = []
                for size in range(MOST_WORDS + 1):
                    at = grams.places(size)
                    for w in at[in_filter(known, grams.fingerprints(at, size))]:
                        rows.append((langs[begin + grams.text[w]], grams.phrase(w, size), size, 1))
                yield _batch(rows, TYPES, ["lang", "phrase", "size", "a"])

    rows = arrow_tasks(docs).mapInArrow(count, "lang string, phrase string, size int, a long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def frequent_phrases(docs: DataFrame, least: int = 30, bits: int = 64) -> DataFrame:
    """(``lang``, ``phrase``, ``size``, ``a``): phrases of 1 to 4 words found ``least`` times.

    A language's empty phrase, of size 0, counts all its words.
    ``a`` counts all occurrences in the language, overlapping ones included.
    A null text is empty, a null language is ``und``. ``bits`` is the width of
    the fingerprints; the result does not depend on it.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text")).select(
        "*", F.xxhash64("lang").alias("lang_key"), F.hash("lang", "text").alias("doc")
    )
    words = frequent_prints(texts, [0, 1], least, None, bits)
    pairs = frequent_prints(texts, [2], least, print_filter(words), bits)
    longer = frequent_prints(texts, list(range(3, MOST_WORDS + 1)), least, print_filter(pairs), bits)
    prints = words.unionByName(pairs).unionByName(longer)
    out = _spelled(texts, prints.where("low = high"), bits)
    clashing = prints.where("low <> high")
    if not clashing.isEmpty():
        # The filter may let others through as well; those are known already, with the same counts.
        out = out.unionByName(_recounted(texts, clashing, least, bits)).distinct()
    return staged(out, "frequent-phrases")


def _parts(phrase: str, start, length):
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 30, n_first: int = 2000, inside_percent: int = 80) -> DataFrame:
    """(``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``) of each language's best phrases.

    A phrase of 2 to 4 words found ``a`` times is cut in two where
    ``score = floor(2000000 * a / (l + r))`` is least; ``l`` and ``r`` count
    its parts and ``n`` all words of the language. Phrases inside a longer one
    found at least ``inside_percent`` as often are left out. Ties go to the more
    frequent phrase, then to the first in byte order. No documents, no rows.
    """
    known = frequent_phrases(docs, least)
    cuts = known.where("size > 1").select(
        "lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k",
        _parts("phrase", F.lit(1), F.col("k")).alias("left"),
        _parts("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    parts = known.where(F.col("size").between(1, MOST_WORDS - 1))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("cast((cast(a as decimal(19,0)) * 2000000BD) div (cast(l as decimal(19,0)) + r) as long)")
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    spans = F.expr(
        "flatten(transform(sequence(2, size - 1), len -> "
        "transform(sequence(1, size - len + 1), at -> struct(at, len))))"
    )
    inside = (
        known.where("size > 2")
        .select("lang", "phrase", "a", F.explode(spans).alias("span"))
        .select("lang", _parts("phrase", F.col("span.at"), F.col("span.len")).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    hidden = F.expr(f"cast(longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * {inside_percent}")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(~hidden, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_first)
    totals = known.where("size = 0").select("lang", F.col("a").alias("n"))
    return first.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(read_documents(spark, data_dir))
