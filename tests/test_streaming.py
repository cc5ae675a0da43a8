import os

from tessera.operators.graph import adjacency_edges, connected_components
from tessera.operators.histogram import color_histogram
from tessera.sources.text import parse_delimited, read_adjacency, read_lines
from tessera.streaming.components import run_components_stream
from tessera.streaming.histogram import published_versions, run_color_histogram_stream
from tessera.streaming.join import run_employee_department_stream

PIXEL = (("red", "smallint"), ("green", "smallint"), ("blue", "smallint"))


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_histogram_stream_restarts_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    write_file(src, "a.txt", "1,2,3\n1,2,3\n\nx,5,6\n")
    write_file(src, "b.txt", "255,255,255\n300,-1,0,9\n")
    first = run_color_histogram_stream(spark, src, out, ckpt, files_per_batch=1)
    assert as_set(first) == as_set(color_histogram(parse_delimited(read_lines(spark, src), PIXEL, mode="lenient")))
    n_versions = len(published_versions(spark, out))
    assert n_versions == 2
    # Stop, then more files arrive; the restarted query only reads new files.
    write_file(src, "c.txt", "1,2,3\n 7 ,8,9\r\n")
    second = run_color_histogram_stream(spark, src, out, ckpt, files_per_batch=1)
    expected = color_histogram(parse_delimited(read_lines(spark, src), PIXEL, mode="lenient"))
    assert as_set(second) == as_set(expected)
    assert len(published_versions(spark, out)) == n_versions + 1
    # Rerunning with nothing new changes nothing.
    third = run_color_histogram_stream(spark, src, out, ckpt, files_per_batch=1)
    assert as_set(third) == as_set(expected)


def test_join_stream_is_exactly_once(spark, scratch):
    emp_schema = "name STRING, dno INT, address STRING"
    deps = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2), ("N", None)], "name STRING, dno INT")
    src = os.path.join(scratch, "emp")
    spark.createDataFrame([("x", 1, "a"), ("y", None, "b")], emp_schema).write.parquet(os.path.join(src, "p1"))
    out = os.path.join(scratch, "joined")
    ckpt = os.path.join(scratch, "ckpt")
    schema = spark.createDataFrame([], emp_schema).schema
    first = run_employee_department_stream(spark, os.path.join(src, "*"), schema, deps, out, ckpt)
    assert as_set(first) == [("x", "A", 1), ("x", "B", 1)]
    spark.createDataFrame([("z", 2, "c"), ("x", 1, "a")], emp_schema).write.parquet(os.path.join(src, "p2"))
    second = run_employee_department_stream(spark, os.path.join(src, "*"), schema, deps, out, ckpt)
    assert as_set(second) == sorted([("x", "A", 1), ("x", "B", 1), ("x", "A", 1), ("x", "B", 1), ("z", "C", 2)], key=str)
    third = run_employee_department_stream(spark, os.path.join(src, "*"), schema, deps, out, ckpt)
    assert third.count() == 5


def test_components_follow_arriving_edges(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, name) for name in ("lines", "components", "marks"))
    files = ["5,6\n9\n8,7,\n", "6,7\r\n5,6\n20,21\n", "21,3,3\n-4,9\n"]
    for i, text in enumerate(files):
        write_file(src, f"{i}.txt", text)
        found = run_components_stream(spark, src, out, ckpt)
        lines = read_adjacency(spark, src)
        assert as_set(found) == as_set(connected_components(adjacency_edges(lines), lines))
    assert dict(as_set(found)) == {5: 5, 6: 5, 7: 5, 8: 5, 9: -4, -4: -4, 20: 3, 21: 3, 3: 3}
    assert as_set(run_components_stream(spark, src, out, ckpt)) == as_set(found)
    assert as_set(run_components_stream(spark, src, f"{out}2", f"{ckpt}2", files_per_batch=1)) == as_set(found)
