"""File-to-file jobs: exact output lines, failures and reruns."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tessera.operators.histogram import color_histogram
from tessera.plans import graphs, histograms, joins
from tessera.plans.histograms import read_histogram_table, upsert_histogram

# A ring of six vertices and a star of four.
SMALL_GRAPH = "1,2,6\n2,1,3\n3,2,4\n4,3,5\n5,4,6\n6,5,1\n7,10\n8,10\n9,10\n10,7,8,9\n"


def write_text(folder, text, name="part.txt"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def read_text(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(os.path.join(folder, p)).read() for p in parts)


def test_histogram_text_job_lines_in_key_order(spark, scratch):
    src = write_text(os.path.join(scratch, "in"), "0,0,255\n0,7,255,9\n-1,300,0\n")
    out = os.path.join(scratch, "out")
    rows = histograms.color_histogram_text_job(spark, src, out)
    assert read_text(out) == "1 -1\t1\n1 0\t2\n2 0\t1\n2 7\t1\n2 300\t1\n3 0\t1\n3 255\t2\n"
    assert sorted(tuple(r) for r in rows.collect())[0] == (1, -1, 1)


def test_histogram_text_job_fails_on_bad_line(spark, scratch):
    src = write_text(os.path.join(scratch, "bad"), "1,2,3\n1,x,3\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        histograms.color_histogram_text_job(spark, src, os.path.join(scratch, "out"))


def test_dataflow_job_writes_null_as_empty_field(spark, scratch):
    src = write_text(os.path.join(scratch, "in"), "1,2,3\n,2,x\n")
    out = os.path.join(scratch, "out")
    histograms.dataflow_histogram_job(spark, src, out)
    lines = sorted(read_text(out).splitlines())
    assert lines == sorted(["1 1 1", "1  1", "2 2 2", "3 3 1", "3  1"])


def test_text_table_jobs(spark, scratch):
    src = write_text(os.path.join(scratch, "in"), "5,5,5\n5,6,\n\n")
    parts = histograms.text_table_channel_histograms(spark, src, os.path.join(scratch, "t1"))
    got = [sorted((tuple(r) for r in p.collect()), key=str) for p in parts]
    assert got[0] == sorted([(1, 5, 2), (1, None, 1)], key=str)
    assert got[1] == sorted([(2, 5, 1), (2, 6, 1), (2, None, 1)], key=str)
    ranked = histograms.text_table_histogram_by_frequency(spark, src, os.path.join(scratch, "t2"))
    assert [tuple(r) for r in ranked[2].collect()] == [(3, None, 2, 1), (3, 5, 1, 2)]
    reloaded = histograms.text_table_reload(spark, src, os.path.join(scratch, "t3"))
    assert reloaded.count() == 3


def test_merges_from_the_same_version_keep_both_batches(spark, scratch, monkeypatch):
    table, commit = f"{scratch}/shared", histograms.commit_version
    batches = [spark.createDataFrame([(1, 7, n)], "channel smallint, intensity smallint, count long") for n in (1, 10, 100)]
    upsert_histogram(spark, table, batches[0], "first")

    def overtaken(*args):
        monkeypatch.setattr(histograms, "commit_version", commit)
        upsert_histogram(spark, table, batches[1], "faster")
        return commit(*args)

    monkeypatch.setattr(histograms, "commit_version", overtaken)
    upsert_histogram(spark, table, batches[2], "slower")
    assert [tuple(r) for r in read_histogram_table(spark, table).collect()] == [(1, 7, 111)]


def test_upsert_skips_a_batch_already_merged(spark, scratch):
    table = os.path.join(scratch, "hist")
    a = spark.createDataFrame([(1, 2, 3), (1, None, 3)], "red SMALLINT, green SMALLINT, blue SMALLINT")
    b = spark.createDataFrame([(1, 9, 9)], "red SMALLINT, green SMALLINT, blue SMALLINT")
    upsert_histogram(spark, table, color_histogram(a), "a")
    upsert_histogram(spark, table, color_histogram(b), "b")
    again = upsert_histogram(spark, table, color_histogram(b), "b")  # a rerun after a stop
    want = sorted((tuple(r) for r in color_histogram(a.unionByName(b)).collect()), key=str)
    assert sorted((tuple(r) for r in again.collect()), key=str) == want
    assert sorted((tuple(r) for r in read_histogram_table(spark, table).collect()), key=str) == want


def test_chained_graph_job_snapshots_lines_and_rerun(spark, scratch):
    src = write_text(os.path.join(scratch, "graph"), SMALL_GRAPH)
    out = os.path.join(scratch, "out")
    sizes = graphs.component_sizes_job(spark, src, out)
    assert sorted(tuple(r) for r in sizes.collect()) == [(1, 6), (7, 4)]
    assert read_text(os.path.join(out, "sizes")) == "1\t6\n7\t4\n"
    assert all(os.path.exists(os.path.join(out, "rounds", f"f{k}", "_SUCCESS")) for k in range(6))
    # A stop while the sizes are written leaves no finished folder behind.
    os.rename(os.path.join(out, "sizes"), os.path.join(out, "sizes.attempt-stopped"))
    rerun = graphs.component_sizes_job(spark, src, out)
    assert read_text(os.path.join(out, "sizes")) == "1\t6\n7\t4\n"
    assert sorted(tuple(r) for r in rerun.collect()) == [(1, 6), (7, 4)]


def test_declared_only_and_edge_graph_jobs(spark, scratch):
    src = write_text(os.path.join(scratch, "graph"), "5,2\n7\n")
    out = os.path.join(scratch, "declared")
    graphs.component_sizes_declared_only_job(spark, src, out)
    assert read_text(out) == "(5,1)\n(7,1)\n"
    adj = spark.createDataFrame([(5, [2]), (7, [])], "id BIGINT, neighbors ARRAY<BIGINT>")
    edge_out = os.path.join(scratch, "edges")
    graphs.component_sizes_from_edges_job(adj, edge_out, heading="Sizes")
    assert read_text(edge_out) == "Sizes\n2 1\n5 1\n"


def test_join_jobs_write_lines(spark, scratch):
    # Employee and department rows made up for the test.
    emp = spark.createDataFrame([("Brandt", 4, "9 Quay Rd, Harbour"), ("Haddad", 6, None), ("Reyes", None, "x")],
                                "name STRING, dno INT, address STRING")
    dep = spark.createDataFrame([("Glazing", 4), ("Masonry", 6)], "name STRING, dno INT")
    emp_path, dep_path = os.path.join(scratch, "e"), os.path.join(scratch, "d")
    emp.write.parquet(emp_path)
    dep.write.parquet(dep_path)
    out = os.path.join(scratch, "joined")
    joins.employee_department_join_job(spark, emp_path, dep_path, out)
    assert sorted(read_text(out).splitlines()) == ["Brandt Glazing", "Haddad Masonry"]
    emp_txt = write_text(os.path.join(scratch, "et"), "Brandt,4,9 Quay Rd, Harbour\nHaddad,06,\nReyes,,x\n")
    dep_txt = write_text(os.path.join(scratch, "dt"), "Glazing,4\nMasonry,6\n")
    untyped_out = os.path.join(scratch, "untyped")
    rows = joins.untyped_join_job(spark, emp_txt, dep_txt, untyped_out)
    assert sorted(tuple(r) for r in rows.collect()) == [("Brandt", "Glazing", "9 Quay Rd")]
    assert read_text(untyped_out) == "Brandt,Glazing,9 Quay Rd\n"
    tt = joins.text_table_join_job(spark, emp_txt, dep_txt, os.path.join(scratch, "te"), os.path.join(scratch, "td"))
    assert sorted(tuple(r) for r in tt.collect()) == [("Brandt", "Glazing"), ("Haddad", "Masonry")]


def test_command_line_runs_a_job(scratch):
    import subprocess
    import sys

    src = write_text(os.path.join(scratch, "cli-in"), "0,0,255\n0,7,255\n")
    out = os.path.join(scratch, "cli-out")
    done = subprocess.run(
        [sys.executable, "-m", "tessera", "color-histogram-text", src, out],
        capture_output=True,
        text=True,
        timeout=600,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "4 result rows" in done.stdout
    assert read_text(out) == "1 0\t2\n2 0\t1\n2 7\t1\n3 255\t2\n"
