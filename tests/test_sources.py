import io
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import columns as C
from quarry.operators import evaluation as ev
from quarry.operators import features as fe
from quarry.sources import text as tx


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_quoted_csv_keeps_commas_and_quotes(spark, tmp_out):
    # Made-up batted-ball export: a quoted field with a comma and a doubled quote, NA markers.
    path = _write(
        os.path.join(tmp_out, "hits.csv"),
        'id,event,des,distance\n1,single,"Lined out, to ""left""",250\n2,NA,"plain",NA\n',
    )
    df = tx.scan_quoted_csv(spark, path, {"id": 0, "des": 2, "distance": 3}, {"id": "long", "distance": "double"})
    rows = sorted(df.collect())
    assert rows[0].des == 'Lined out, to "left"' and rows[0].distance == 250.0
    assert rows[1].distance is None


def test_labeled_matrix_and_whitespace_table(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "m.csv"), "1;2;?;RB\n4;5;6;NRB\n")
    m = sorted(tx.scan_labeled_matrix(spark, path, sep=";", na="?").collect())
    assert [r.row_id for r in m] == [0, 1]
    assert m[0].features == [1.0, 2.0, None] and m[1].label == "NRB"
    path = _write(os.path.join(tmp_out, "w.txt"), "day  tave gust\n1  3.5 ***\n2 -1.0  4\n")
    w = sorted(tx.scan_whitespace_table(spark, path, ["day", "tave", "gust"], numeric=["tave", "gust"]).collect())
    assert [(r.day, r.tave, r.gust) for r in w] == [("1", 3.5, None), ("2", -1.0, 4.0)]


def test_header_csv_and_keyed_text_round_trip(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "movies.csv"), 'movieId,title,genres\n1,"A, B (1999)",Comedy\n')
    df = tx.scan_header_csv(spark, path, "movieId long, title string, genres string")
    assert df.first().title == "A, B (1999)"
    out = os.path.join(tmp_out, "report")
    tx.sink_keyed_text(df, "title", ["movieId", "genres"], out, labels=["id", "genres"])
    assert spark.read.text(out).first().value == "A, B (1999)\tid: 1 genres: Comedy"
    staged = tx.sink_stage(df, os.path.join(tmp_out, "stage"))
    assert staged.collect() == df.collect()


def test_tensor_shards_round_trip(spark, tmp_out):
    folder = os.path.join(tmp_out, "shards")
    os.makedirs(folder)
    x = np.arange(2 * 3 * 4, dtype="float32").reshape(2, 3, 4)
    buf = io.BytesIO()
    np.savez(buf, x=x, y=np.array(["a", "b"]))
    with open(os.path.join(folder, "part0.npz"), "wb") as f:
        f.write(buf.getvalue())
    rows = sorted(tx.scan_tensor_shards(spark, folder).collect(), key=lambda r: r.pos)
    assert [r.label for r in rows] == ["a", "b"]
    assert rows[1].values == x[1].ravel().tolist()


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("Heat (1995) (2001)", "A||B|", "S", "[1.5, 2 3,x]", "home_run_double")],
        "title string, genres string, team string, seg string, ev string",
    )
    r = df.select(
        C.extract_year("title").alias("y"), C.list_length("genres").alias("n"),
        C.team_key("team").alias("k"), C.array_mean(C.parse_number_list("seg")).alias("m"),
        C.classify_outcome("ev").alias("o"), C.classify_outcome("ev", exact=True).alias("oe"),
    ).first()
    assert (r.y, r.n, r.k, r.o, r.oe) == ("1995", 3, "S00", "home_run", None)
    assert r.m == pytest.approx(6.5 / 3)
    s = spark.createDataFrame([([1.0, 3.0, 3.0], [0.0, 0.0, 0.0])], "a array<double>, b array<double>")
    v = s.select(
        C.euclidean_distance("a", "b").alias("d"), C.softmax_argmax("a").alias("i"), C.softmax("a").alias("p")
    ).first()
    assert v.d == pytest.approx(math.sqrt(19)) and v.i == 1 and sum(v.p) == pytest.approx(1.0)
    e = spark.createDataFrame([(2.0, 0.0), (0.0, 0.5), (0.0, 0.0), (None, 2.0)], "e double, d double")
    got = [x.s for x in e.select(C.energy_dance_score("e", "d").alias("s")).collect()]
    assert got == [2.0, 0.5, None, 2.0]


def test_evaluation_helpers(spark):
    pred = spark.createDataFrame([(1, 1, 1.0, 2.0), (1, -1, 3.0, 1.0), (2, 1, 0.0, 0.0)],
                                 "g int, y int, predicted double, target double")
    acc = {r.g: r.accuracy for r in ev.accuracy(pred.withColumn("p", F.lit(1)), ["g"], "p").collect()}
    assert acc == {1: 0.5, 2: 1.0}
    err = ev.regression_errors(pred).first()
    assert err.mae == pytest.approx(1.0) and err.rmse == pytest.approx(math.sqrt(5 / 3))
    coefs = spark.createDataFrame([("a", 0.5), ("b", -2.0), ("c", 2.0), ("d", 0.1)], "feature string, weight double")
    assert [r.feature for r in ev.top_features_by_weight(coefs).collect()] == ["b", "c", "a"]
    res = spark.createDataFrame([(0, 1, 0.8), (0, 2, 0.8), (1, 3, 0.5)], "exp int, config_id int, score double")
    assert {(r.exp, r.config_id) for r in ev.best_config(res, "score", ["exp"]).collect()} == {(0, 1), (1, 3)}
    stacked = fe.union_labeled({"a": spark.range(2), "b": spark.range(1)})
    assert sorted(r.label for r in stacked.collect()) == ["a", "a", "b"]
    assembled = fe.assemble_features(pred, ["predicted"], ["target"], bias=True).first()
    assert assembled.features == [1.0, 1.0] and assembled.targets == [2.0]
