import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tessera.sources.text import parse_adjacency, parse_delimited, validate_adjacency, validate_delimited

PIXEL = (("red", "smallint"), ("green", "smallint"), ("blue", "smallint"))


def lines(spark, values, col="value"):
    return spark.createDataFrame([(v,) for v in values], f"{col} STRING")


def test_lenient_fields(spark):
    cases = {
        "300,-1,0": (300, -1, 0),
        "1,2": (1, 2, None),
        "x,2,3": (None, 2, 3),
        "": (None, None, None),
        " 1, 2,3 ": (1, 2, 3),
        "1,2,3,4": (1, 2, 3),
        "1,,3": (1, None, 3),
        "7,8,9\r": (7, 8, 9),
        "\t5 ,6,7,": (5, 6, 7),
        "65536,32767,-32768": (None, 32767, -32768),
        "12a,NaN,null": (None, None, None),
        "0x1F,+5,1.0": (None, None, None),
        "１,2,3": (None, 2, 3),  # full-width digit one
        "1;2;3": (None, None, None),
    }
    df = parse_delimited(lines(spark, list(cases)), PIXEL, mode="lenient").collect()
    got = sorted((tuple(r) for r in df), key=str)
    want = sorted(cases.values(), key=str)
    assert got == want


def test_lenient_keeps_row_count(spark):
    values = ["", "1,2,3", "", "a"]
    assert parse_delimited(lines(spark, values), PIXEL, mode="lenient").count() == 4


def test_strict_accepts_good_lines_and_ignores_extra_fields(spark):
    rows = parse_delimited(lines(spark, ["1,2,3,4", "300,-1,0"]), PIXEL, mode="strict").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2, 3), (300, -1, 0)]


@pytest.mark.parametrize("bad", ["x,2,3", "1,2", "", " 1,2,3", "70000,1,1"])
def test_strict_fails_the_job(spark, bad):
    df = parse_delimited(lines(spark, ["1,2,3", bad]), PIXEL, mode="strict")
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.collect()


def test_strict_cuts_each_line_once(spark):
    df = parse_delimited(lines(spark, ["1,2,3"]), PIXEL, mode="strict")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_strict_failure_survives_column_pruning(spark):
    df = parse_delimited(lines(spark, ["1,2,3", "1,x,3"]), PIXEL, mode="strict")
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.select("red").collect()
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.count()


def test_untyped_fields(spark):
    schema = (("f1", "string"), ("f2", "string"), ("f3", "string"))
    df = parse_delimited(lines(spark, ["1,,3", "", " 1, 2,3 ", "a,b"]), schema, mode="untyped")
    got = sorted(df.collect(), key=lambda r: str(tuple(r)))
    want = sorted([("1", None, "3"), (None, None, None), (" 1", " 2", "3 "), ("a", "b", None)], key=str)
    assert [tuple(r) for r in got] == want


def test_validate_delimited_reasons(spark):
    values = ["1,2,3", "", "1,2", "1,,3", "1,x,3", "1,2,70000", "4,5,6,7"]
    rows = validate_delimited(lines(spark, values, "line"), PIXEL).collect()
    by_line = {r["line"]: r for r in rows}
    assert by_line["1,2,3"]["valid"] and by_line["4,5,6,7"]["valid"]
    assert by_line[""]["reason"] == "empty line"
    assert by_line["1,2"]["reason"] == "fewer than 3 fields"
    assert by_line["1,,3"]["reason"] == "field 2 empty"
    assert by_line["1,x,3"]["reason"] == "field 2 not an integer"
    assert by_line["1,2,70000"]["reason"] == "field 3 out of smallint range"
    assert sum(r["valid"] for r in rows) == 2


def test_parse_adjacency(spark):
    df = parse_adjacency(lines(spark, ["1,3,4,6", "7", "5,2,", "9,9,9", "-3,4"], "line"))
    got = {r["id"]: r["neighbors"] for r in df.collect()}
    assert got == {1: [3, 4, 6], 7: [], 5: [2], 9: [9, 9], -3: [4]}


@pytest.mark.parametrize("bad", ["", ",", "1,,2", "1,2,,", "1, 2", "a,1", "99999999999999999999,1"])
def test_parse_adjacency_fails_on_malformed_line(spark, bad):
    df = parse_adjacency(lines(spark, ["1,2", bad], "line"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        df.collect()


def test_validate_adjacency(spark):
    values = ["1,2,3", "4,", "", "1, 2", "x", "99999999999999999999"]
    rows = validate_adjacency(lines(spark, values, "line")).collect()
    valid = sorted((r["id"], tuple(r["neighbors"])) for r in rows if r["valid"])
    assert valid == [(1, (2, 3)), (4, ())]
    bad = {r["line"]: r["reason"] for r in rows if not r["valid"]}
    assert set(bad) == {"", "1, 2", "x", "99999999999999999999"}
    assert bad["99999999999999999999"] == "id outside the 64-bit range"
