"""Native column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Space and the control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside higher-order functions a column expression is evaluated again for
    every element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


#: Elements that ``running`` handles with one growing list.
RUN = 64


def running(values: Column, zero: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element the ``join`` of all before it; ``join`` is associative, ``zero`` neutral.

    Growing one list element by element copies it each time. Runs of 64 elements
    are joined first, then the runs, so long arrays take time in proportion.
    """

    def scan(some: Column, start: Column) -> Column:
        kind = F.struct(start.alias("all"), F.slice(F.array(start), 1, 0).alias("before"))
        return F.aggregate(
            some,
            kind,
            lambda acc, x: F.struct(
                join(acc["all"], x).alias("all"), F.array_append(acc["before"], acc["all"]).alias("before")
            ),
        )["before"]

    def over(all_values: Column) -> Column:
        last = F.floor((F.size(all_values) - 1) / RUN).cast("int")
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_values, i * RUN + 1, RUN))
        return let(
            runs,
            lambda parts: let(
                scan(F.transform(parts, lambda part: F.aggregate(part, zero, join)), zero),
                lambda starts: F.flatten(F.transform(parts, lambda part, i: scan(part, F.get(starts, i)))),
            ),
        )

    return F.when(F.size(values) > 0, let(values, over)).otherwise(F.slice(F.array(zero), 1, 0))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces of ``text`` between runs of separators."""
    return F.array_remove(F.split(text, separators), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; equal texts share it.

    Joining on the text instead of a row id needs no unique ids, and copies
    share one set of intermediate rows.
    """
    return F.struct(
        F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b")
    )


def read_documents(spark, data_dir: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return read_table(spark, data_dir, "documents")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again.

    Cuts lineage, so lost executors cost no recomputation, and lets Spark see
    the real size before it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
