"""The corpus pipeline on rows with odd ids and columns, and as a whole."""

import random

import corpus_pipeline

RANDOM = random.Random(3)
SCHEMA = "doc_id long, text string, n_chars long, new_text string, row_key int, row string, kept boolean"


def prose(n):
    return " ".join("".join(RANDOM.choice("abdegiklmnoprstu") for _ in range(5)) for _ in range(n)) + "."


def tables(spark, folder, rows, passage):
    """A folder with ``documents``, whose extra columns have names that stages use, and ``benchmark``."""
    docs = [(i, t, None if t is None else len(t), f"own {k}", k, "r", None) for k, (i, t) in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_missing_and_repeated_ids_and_clashing_columns(spark, tmp_out):
    texts = [prose(120) for _ in range(5)]
    # Made up for the test: two ids are missing, 7 stands for two texts, and 4 and 9 are copies.
    ids = [None, None, 7, 7, 9, 4, None]
    rows = list(zip(ids, [*texts, texts[4], texts[4]], strict=True))
    docs = tables(spark, tmp_out, rows, prose(30))

    def found(df):
        assert df.columns == docs.columns
        return sorted(df.collect(), key=lambda r: r["row_key"])

    given = found(docs)
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.benchmark_passages, corpus_pipeline.secrets):
        assert found(stage(spark, docs, tmp_out)) == given, stage.__name__
    assert found(corpus_pipeline.near_duplicates(spark, docs, tmp_out)) == [*given[:4], given[5]]


def test_texts_are_not_shuffled_to_drop_benchmark_passages(spark, tmp_out):
    passage = prose(30)
    rows = [(i, prose(200)) for i in range(400)] + [(400, f"{prose(60)} {passage}")]
    docs = tables(spark, tmp_out, rows, passage)
    kept = corpus_pipeline.benchmark_passages(spark, docs, tmp_out)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    given = spark.conf.get(limit)
    spark.conf.set(limit, "64kb")  # less than the texts, more than one key
    try:
        assert "Exchange hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, given)
    assert kept.count() == 400


def test_whole_run(spark, tmp_out):
    passage = prose(30)
    good = [prose(80) for _ in range(6)]
    rows = list(enumerate(good))
    rows += [(10, good[0]), (11, f"{prose(60)} {passage}"), (12, "too short"), (13, None), (14, "")]
    # A made-up credential.
    rows.append((15, f"{prose(60)} password = hunter22hunter"))
    tables(spark, tmp_out, rows, passage)
    placed = corpus_pipeline.run(spark, tmp_out).collect()
    assert sorted(r["doc_id"] for r in placed) == [0, 1, 2, 3, 4, 5, 15]
    assert len({r["sequence_id"] for r in placed}) == 1


def test_no_documents(spark, tmp_out):
    tables(spark, tmp_out, [], "")
    assert corpus_pipeline.run(spark, tmp_out).collect() == []
