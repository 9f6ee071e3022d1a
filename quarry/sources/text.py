"""Delimited-text readers and keyed-text writers.

Readers declare their columns and cast once with ``try_cast``, so a
malformed number becomes NULL instead of failing a task, and a missing-value
marker becomes SQL NULL. Writers never overwrite: a report folder that
already exists is an error, so no earlier output is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import arrow_tasks


def sink_keyed_text(
    df: DataFrame,
    key: str,
    values: Sequence[str],
    path: str,
    labels: Sequence[str] | None = None,
) -> None:
    """Write ``key<TAB>value ...`` lines, one folder per report.

    With ``labels`` each value is written as ``label: value``; values are
    separated by single spaces. NULL values are written as ``null``.
    """
    parts = []
    for i, name in enumerate(values):
        text = F.coalesce(F.col(name).cast("string"), F.lit("null"))
        if labels:
            text = F.concat(F.lit(f"{labels[i]}: "), text)
        parts.append(text)
    line = F.concat_ws(
        "\t", F.coalesce(F.col(key).cast("string"), F.lit("null")), F.concat_ws(" ", *parts)
    )
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def scan_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>value`` lines written by ``sink_keyed_text`` as (key, value)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts.getItem(0).alias("key"), parts.getItem(1).alias("value"))


def sink_stage(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` once as Parquet and return a reader of the stored copy.

    Later reports read the stage instead of recomputing the plan, and a lost
    executor recomputes from the stage rather than from raw input.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scan_quoted_csv(
    spark: SparkSession,
    path: str,
    positions: dict[str, int],
    types: dict[str, str] | None = None,
    na: str = "NA",
) -> DataFrame:
    """Read a quoted CSV with a header and pick fields by position.

    Commas inside double quotes stay in the field, doubled quotes are an
    escaped quote, ``na`` is NULL. ``positions`` maps output names to 0-based
    field positions; ``types`` casts chosen names with ``try_cast``.
    """
    raw = spark.read.csv(
        path, header=True, quote='"', escape='"', nullValue=na, mode="PERMISSIVE"
    )
    cols = raw.columns
    types = types or {}
    out = []
    for name, pos in positions.items():
        c = F.col(f"`{cols[pos]}`")
        if name in types:
            c = c.try_cast(types[name])
        out.append(c.alias(name))
    return raw.select(*out)


def scan_header_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV with a header row into a declared schema."""
    return spark.read.schema(schema).csv(path, header=True, quote='"', escape='"')


def scan_labeled_matrix(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    na: str | None = None,
    header: bool = False,
    label_last: bool = True,
) -> DataFrame:
    """Read numeric rows into ``row_id, features array<double>, label string``.

    ``header`` must be given explicitly, so a first data row is never eaten
    as a header. Missing markers become NULL features. ``row_id`` is the
    0-based line number among data rows of the file (single-file input).
    """
    reader = spark.read.option("sep", sep).option("header", header)
    if na is not None:
        reader = reader.option("nullValue", na)
    raw = reader.csv(path)
    cols = [F.col(f"`{c}`") for c in raw.columns]
    feats = cols[:-1] if label_last else cols
    df = raw.select(
        F.array(*[c.try_cast("double") for c in feats]).alias("features"),
        (cols[-1] if label_last else F.lit(None).cast("string")).alias("label"),
    )
    return _with_line_ids(df)


def _with_line_ids(df: DataFrame) -> DataFrame:
    """Attach stable 0-based ids in file order using partition offsets."""
    indexed = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id is unique and ordered within a read partition;
    # the rank below turns it into a dense row number that is the same for
    # every re-execution of the same file split.
    from pyspark.sql.window import Window

    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"),
    )
    first = indexed.groupBy("_pid").agg(F.min("_pos").alias("_first"))
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .join(F.broadcast(first), "_pid")
        .select(
            (F.col("_off") + F.col("_pos") - F.col("_first")).alias("row_id"),
            *[c for c in df.columns],
        )
    )


def scan_whitespace_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    na: str = "***",
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Read a table whose fields are separated by runs of white space.

    The first line (a header equal to ``columns``) is skipped, ``na`` is
    NULL, and ``numeric`` columns are cast to double.
    """
    lines = spark.read.text(path)
    fields = F.split(F.trim(F.col("value")), r"\s+")
    header = " ".join(columns)
    parsed = lines.filter(
        (F.trim(F.col("value")) != "")
        & (F.regexp_replace(F.trim(F.col("value")), r"\s+", " ") != header)
    ).select(fields.alias("f"))
    out = []
    for i, name in enumerate(columns):
        raw = F.get(F.col("f"), i)
        raw = F.when(raw != na, raw)
        out.append((raw.try_cast("double") if name in numeric else raw).alias(name))
    return parsed.select(*out)


def scan_tensor_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of NumPy ``.npz`` shards, one sample per output row.

    Each shard holds ``x`` (N samples of any shape) and optionally ``y``
    (N labels). Output: ``shard, pos, values array<float>, label string``.
    Shards are decoded on the executors in Arrow batches, never on the driver.
    """
    import io

    import numpy as np
    import pandas as pd

    schema = "shard string, pos int, values array<float>, label string"

    def decode(batches):
        for pdf in batches:
            for shard, content in zip(pdf["path"], pdf["content"]):
                with np.load(io.BytesIO(content), allow_pickle=False) as data:
                    x = data["x"].astype("float32")
                    y = data["y"] if "y" in data.files else None
                n = x.shape[0]
                flat = x.reshape(n, -1)
                yield pd.DataFrame(
                    {
                        "shard": [shard] * n,
                        "pos": np.arange(n, dtype="int32"),
                        "values": list(flat),
                        "label": [None] * n if y is None else [str(v) for v in y],
                    }
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").load(path)
    return arrow_tasks(files.select("path", "content")).mapInPandas(decode, schema)
