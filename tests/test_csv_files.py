"""Tables survive CSV whatever their text holds, and lines that do not fit are kept."""

import datetime as dt
import os

import pytest

from conftest import data_dir
from oracle import assert_matches
from quarry.plans import ballparks as bp
from quarry.sources.csv_files import import_csv, through_csv

SCHEMA = "k long, text string, other string, x double, day date, at timestamp"

# Made-up texts that plain CSV readers are known to change.
ODD_TEXTS = [
    "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", '\\"', "two\nlines", "cr\rlf\r\nend\n", " outer ", "\t",
    "NA", "na", "␛NA", "␛-NA", "␛", "␛␛n", "␛\n", "", "\\N", "null", "#x", "été 日本", "'", "1,5", None,
]


def test_odd_texts_survive_the_round_trip(spark):
    day, at = dt.date(2020, 2, 29), dt.datetime(2020, 2, 29, 1, 2, 3, 456789)
    rows = [(i, t, ODD_TEXTS[-1 - i], i / 3, day, at) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, None, None, None, None, None), (1, "a,b", "x", float("inf"), None, None), rows[3]]
    given = spark.createDataFrame(rows, SCHEMA)
    got, rejected = through_csv(given.repartition(3), "odd")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, given.collect()))
    assert rejected.count() == 0
    empty, _ = through_csv(given.limit(0), "empty")
    assert empty.collect() == [] and empty.columns == given.columns


def test_lines_that_do_not_fit_are_kept(spark, tmp_out):
    lines = ["k,text,x", "1,ok,2.5", "2,too few", "x,no number,1", "3,too,4,many", '4,"a, ""b""",NA', "5,,1"]
    with open(os.path.join(tmp_out, "part.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    schema = spark.createDataFrame([], "k long, text string, x double").schema
    good, rejected = import_csv(spark, tmp_out, schema)
    assert sorted(r.k for r in good.collect()) == [1, 4, 5]
    assert {r.k: r.text for r in good.collect()}[4] == 'a, "b"'
    assert sorted(r.line for r in rejected.collect()) == sorted([lines[2], lines[3], lines[4]])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ballpark_report_from_csv_equals_the_report_from_tables(spark, scale):
    d = data_dir(scale)
    assert_matches(bp.ballpark_outcomes_from_csv_job(spark, d), d, bp.BALLPARK_OUTCOMES_SQL)
