"""Tables as folders of CSV files that read back exactly as they were written.

Files have a header line, commas between fields, and double quotes, doubled
inside, around fields that need them; a backslash is an ordinary character.
Missing values are written as a marker, ``NA`` unless another is named.

Plain CSV cannot tell a text that equals the marker from a missing value, and a
line break inside a field keeps Spark from splitting a file over tasks. Both are
written behind the sign ``␛``: ``␛n`` and ``␛r`` for line breaks,
``␛-`` before a text equal to the marker, and the sign itself doubled.
Files from elsewhere that do not use the sign are read like any other CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path

SIGN = "␛"
REJECTED = "_rejected_line"
OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def encode_text(text: Column, na: str) -> Column:
    """``text`` on one line, and never equal to the marker ``na``."""
    out = F.replace(text, F.lit(SIGN), F.lit(SIGN * 2))
    out = F.replace(F.replace(out, F.lit("\n"), F.lit(f"{SIGN}n")), F.lit("\r"), F.lit(f"{SIGN}r"))
    return F.when(text == na, F.lit(f"{SIGN}-{na}")).otherwise(out)


def decode_text(text: Column) -> Column:
    """The text that ``encode_text`` was given."""
    pieces = F.transform(
        F.split(text, SIGN * 2),
        lambda p: F.replace(
            F.replace(F.replace(p, F.lit(f"{SIGN}n"), F.lit("\n")), F.lit(f"{SIGN}r"), F.lit("\r")),
            F.lit(f"{SIGN}-"),
            F.lit(""),
        ),
    )
    return F.when(F.contains(text, F.lit(SIGN)), F.array_join(pieces, SIGN)).otherwise(text)


def _texts(df: DataFrame, change) -> DataFrame:
    names = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name != REJECTED]
    return df.withColumns({name: change(F.col(f"`{name}`")) for name in names})


def export_csv(df: DataFrame, path: str, na: str = "NA") -> None:
    """Write all columns of ``df`` to a new folder of CSV files."""
    _texts(df, lambda c: encode_text(c, na)).write.options(**OPTIONS, nullValue=na).csv(path)


def import_csv(
    spark: SparkSession, path: str, schema: T.StructType, na: str = "NA"
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files into declared columns: (rows, rejected lines).

    A line with too few or too many fields, or with a field that its column's
    type cannot hold, is rejected as a whole and kept as it stood in column
    ``line``, so that no input is lost unseen. The parsed lines are stored once
    in the shared folder and both results read from there.
    """
    declared = T.StructType([*[T.StructField(f.name, f.dataType) for f in schema], T.StructField(REJECTED, T.StringType())])
    parsed = spark.read.schema(declared).csv(
        path, **OPTIONS, nullValue=na, mode="PERMISSIVE", columnNameOfCorruptRecord=REJECTED
    )
    stage = scratch_path(spark, "csv-lines")
    _texts(parsed, decode_text).write.parquet(stage)
    stored = spark.read.schema(declared).parquet(stage)
    good = stored.where(F.col(REJECTED).isNull()).drop(REJECTED)
    return good, stored.where(F.col(REJECTED).isNotNull()).select(F.col(REJECTED).alias("line"))


def through_csv(df: DataFrame, name: str, na: str = "NA") -> tuple[DataFrame, DataFrame]:
    """``df`` written to a fresh folder of CSV files and read back: (rows, rejected lines)."""
    path = scratch_path(df.sparkSession, f"{name}-csv")
    export_csv(df, path, na)
    return import_csv(df.sparkSession, path, df.schema, na)
