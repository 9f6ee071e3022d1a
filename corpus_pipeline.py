"""Document curation from raw text to packed training sequences.

Each stage reads all documents that the one before kept and returns documents
again, the last one their places in training sequences. ``run`` writes every
stage's result as Parquet before the next one reads it.

Ids may be missing or repeated: every row is a document of its own. Stages that
judge rows one by one carry the whole row along as one value, so its columns
never clash with theirs. The others match results by a key given to each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import match_benchmark
from quarry.llm.expressions import staged
from quarry.llm.packing import pack_documents
from quarry.llm.quality import clean_lines
from quarry.llm.secrets import redact_secrets
from quarry.llm.similarity import similarity_classes
from quarry.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """A unique ``row_key`` and all columns in ``row``, written so that every read finds the same keys."""
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row"))
    return staged(keyed, "keyed-documents")


def _by_key(rows: DataFrame) -> DataFrame:
    """Keyed rows as the operators read them, with the key for an id."""
    return rows.select(F.col("row_key").alias("doc_id"), "row.text")


def _whole(docs: DataFrame) -> DataFrame:
    """Texts as the operators read them, with all columns of ``docs`` in ``row``."""
    return docs.select(F.lit(None).alias("doc_id"), "text", F.struct("*").alias("row"))


def _with_text(rows: DataFrame, text: str) -> DataFrame:
    """The columns of ``row`` with a new text and its length."""
    row = F.col("row").withField("text", F.col(text))
    if "n_chars" in rows.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(text).cast("long"))
    return rows.select(row.alias("row")).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents, and the failing lines of the others."""
    judged = clean_lines(_whole(docs), carried=("row",))
    # Exploded instead of filtered: a filter would be moved ahead and judge every text twice.
    kept = F.when(F.col("kept"), F.array(F.struct("row", "clean_text")))
    return _with_text(judged.select(F.explode(kept).alias("k")).select("k.*"), "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the smallest id, missing ones last."""
    rows = _keyed(docs)
    classes = similarity_classes(_by_key(rows)).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_key")
    members = rows.select("row_key", "row.doc_id").join(classes, "row_key")
    first = members.groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row_key"), "row_key", "left_semi").select("row.*")


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    rows = _keyed(docs)
    found = match_benchmark(_by_key(rows), read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    # Written first, so that Spark sees how few keys these are and need not shuffle the texts.
    hit = staged(found.select(F.col("doc_id").alias("row_key")), "benchmark-documents")
    return rows.join(hit, "row_key", "left_anti").select("row.*")


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text by their kind."""
    return _with_text(redact_secrets(_whole(docs), carried=("row",)), "text")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
