"""Line-first cleaning: judge lines, drop those that fail, then judge what is left.

Punctuation, navigation and boilerplate rules run on each line. A document
that loses more than a set share of its text to them is rejected; a document
that stays keeps only its passing lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import let, read_documents, split_words, text_or_empty

SYMBOLS = "#*$%&|<>"
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
#: Percent of words that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Percent of a document's characters (blanks aside) that its failing lines may hold.
MAX_LOST = 50

#: Phrases of site furniture and notices; a line of up to 40 words with one fails.
BOILERPLATE = (
    "all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
    "|click here|sign up for|subscribe to our|enable javascript|lorem ipsum|share this (page|article)"
)


def _characters(text: Column) -> Column:
    """Characters of a text that are not blanks."""
    return F.length(F.translate(text, BLANK_CHARACTERS, ""))


def line_fails(line: Column) -> Column:
    """Whether one line with words breaks a rule.

    * punctuation: a run of two or more marks such as ``!!`` or ``###`` after at
      least every third word;
    * navigation: at least three separators such as ``|``, and one for every
      four words;
    * boilerplate: a stock phrase in a line of up to 40 words.
    """

    def judged(n_words: Column) -> Column:
        marks = F.regexp_count(line, F.lit(r"[#*$%&!?~^=]{2,}"))
        bars = F.regexp_count(line, F.lit("[|»›•·]"))
        stock = F.rlike(F.lower(line), F.lit(BOILERPLATE))
        return (
            ((n_words >= 3) & (3 * marks >= n_words))
            | ((bars >= 3) & (4 * bars >= n_words))
            | ((n_words <= 40) & stock)
        )

    return let(F.size(split_words(line)), judged)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``.

    The windows' hashes are sorted with their positions, so equal windows are
    neighbours; the positions that have an equal neighbour, sorted again, each
    add the words up to the next one, three at most.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
            i.alias("i"),
        ),
    )

    def repeated(order: Column) -> Column:
        twins = F.filter(
            order,
            lambda w, k: (w["h"] == F.get(order, k + 1)["h"])
            | ((k > 0) & (w["h"] == F.get(order, F.greatest(k - 1, F.lit(0)))["h"])),
        )
        return F.array_sort(F.transform(twins, lambda w: w["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda acc, i: F.struct(
                i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")
            ),
        )["n"]

    found = let(let(F.array_sort(windows), repeated), covered)
    return F.when(F.size(words) >= 4, found).otherwise(F.lit(0).cast("long"))


def clean_lines(docs: DataFrame, max_lost: int = MAX_LOST, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its measures, verdict and cleaned text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, ``lost_chars``
    and ``clean_text`` (the passing lines), then the columns named in ``carried``.
    A null or empty text has no words and is rejected. Repeated rows each keep
    their own result; an empty table gives no rows.
    """
    text = F.col("text")
    lines = F.split(text, "\n")
    has_word = F.filter(lines, lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    fails = F.transform(
        lines,
        lambda x: F.struct(
            x.alias("line"), (F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")) & line_fails(x)).alias("fails")
        ),
    )
    lines_out = let(
        fails,
        lambda all_lines: F.struct(
            F.array_join(
                F.transform(F.filter(all_lines, lambda x: ~x["fails"]), lambda x: x["line"]), "\n"
            ).alias("clean"),
            F.aggregate(
                F.filter(all_lines, lambda x: x["fails"]),
                F.lit(0),
                lambda n, x: n + _characters(x["line"]),
            ).alias("lost"),
        ),
    )
    words = let(
        split_words(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("again")),
    )
    measured = docs.select("doc_id", text_or_empty().alias("text"), *carried).select(
        "doc_id",
        words.alias("words"),
        _characters(text).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(has_word, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long")
        .alias("n_dup_lines"),
        lines_out.alias("lines"),
        *carried,
    )
    n_words, again = F.col("words.n"), F.col("words.again")
    failed = (n_words < MIN_WORDS) | (100 * again > MAX_REPEATED * n_words)
    lost = F.col("lines.lost").cast("long")
    return measured.select(
        "doc_id",
        n_words.alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        again.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (100 * lost <= max_lost * F.col("word_chars"))).alias("kept"),
        lost.alias("lost_chars"),
        F.col("lines.clean").alias("clean_text"),
        *carried,
    )


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    return clean_lines(read_documents(spark, data_dir)).drop("clean_text")
