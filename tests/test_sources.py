import os

from pyspark.sql import functions as F

from tessera.sources.generators import lognormal_graph
from tessera.sources.tables import create_text_table, drop_table, load_table, run_sql
from tessera.sources.text import read_adjacency, read_delimited, read_lines


def write_raw(path, name, content: bytes):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "wb") as f:
        f.write(content)


def test_read_lines_terminators(spark, scratch):
    folder = os.path.join(scratch, "lines")
    write_raw(folder, "a.txt", b"1,2,3\r\n\n  4,5 \n7\r8,9\n")
    write_raw(folder, "b.txt", b"x\r\r\n")
    got = sorted(r["value"] for r in read_lines(spark, folder).collect())
    assert got == sorted(["1,2,3", "", "  4,5 ", "7\r8,9", "x\r"])


def test_read_delimited_files(spark, scratch):
    folder = os.path.join(scratch, "pixels")
    write_raw(folder, "p.txt", b"1,2,3\n300,-1,0,9\n")
    got = sorted(tuple(r) for r in read_delimited(spark, folder, [("r", "smallint"), ("g", "smallint"), ("b", "smallint")]).collect())
    assert got == [(1, 2, 3), (300, -1, 0)]


def test_read_adjacency_files(spark, scratch):
    folder = os.path.join(scratch, "adj")
    write_raw(folder, "g.txt", b"1,3,4,6\n7\n5,2,\n")
    got = {r["id"]: r["neighbors"] for r in read_adjacency(spark, folder).collect()}
    assert got == {1: [3, 4, 6], 7: [], 5: [2]}


def test_text_table_reload_and_parameters(spark, scratch):
    src = os.path.join(scratch, "colors-src")
    write_raw(src, "c.txt", b"1,2,3\n\n x,5,6\n70000,1,2,3\n")
    location = os.path.join(scratch, "colors-table")
    drop_table(spark, "colors_t")
    drop_table(spark, "colors_t")  # dropping a missing table is not an error
    create_text_table(spark, "colors_t", [("red", "smallint"), ("green", "smallint"), ("blue", "smallint")], location)
    load_table(spark, "colors_t", src)
    load_table(spark, "colors_t", src)
    rows = sorted((tuple(r) for r in spark.table("colors_t").collect()), key=str)
    assert rows == sorted([(1, 2, 3), (None, None, None), (None, 5, 6), (None, 1, 2)], key=str)
    counted = run_sql(
        spark,
        "SELECT CAST(:c AS SMALLINT) AS channel, IDENTIFIER(:col) AS intensity, COUNT(1) AS n "
        "FROM IDENTIFIER(:t) GROUP BY IDENTIFIER(:col)",
        {"t": "colors_t", "col": "green", "c": 2},
    )
    assert sorted((tuple(r) for r in counted.collect()), key=str) == sorted([(2, 2, 1), (2, None, 1), (2, 5, 1), (2, 1, 1)], key=str)
    drop_table(spark, "colors_t")


def test_text_table_keeps_blanks_in_text(spark, scratch):
    src = os.path.join(scratch, "dept-src")
    # Department lines made up for the test.
    write_raw(src, "d.txt", "  Maintenance ,28\nÉnergie,31\n".encode())
    drop_table(spark, "dept_t")
    create_text_table(spark, "dept_t", [("name", "string"), ("dno", "int")], os.path.join(scratch, "dept-table"))
    load_table(spark, "dept_t", src)
    assert sorted(tuple(r) for r in spark.table("dept_t").collect()) == [("  Maintenance ", 28), ("Énergie", 31)]
    drop_table(spark, "dept_t")


def test_lognormal_graph_properties(spark):
    g = lognormal_graph(spark, 100, seed=3)
    rows = g.collect()
    assert rows, "graph has edges"
    assert all(0 <= r["src"] < 100 and 0 <= r["dst"] < 100 and r["weight"] == 1.0 for r in rows)
    degrees = g.groupBy("src").count().agg(F.max("count")).first()[0]
    assert degrees < 100
    again = lognormal_graph(spark, 100, seed=3).repartition(7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in rows)
    other = lognormal_graph(spark, 100, seed=4).collect()
    assert sorted(tuple(r) for r in other) != sorted(tuple(r) for r in rows)
    # mean log-degree of vertices with edges is near mu for a large n
    big = lognormal_graph(spark, 100_000, mu=2.0, sigma=0.5, seed=1).groupBy("src").count()
    mean_log = big.agg(F.avg(F.log(F.col("count") + F.lit(0.5)))).first()[0]
    assert abs(mean_log - 2.0) < 0.1


def test_recommended_conf_sizes_partitions():
    from tessera.config import recommended_conf

    conf = recommended_conf(input_bytes=100 << 40, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    small = recommended_conf(input_bytes=1 << 20, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_lognormal_graph_does_not_depend_on_partitions(spark):
    a = sorted(tuple(r) for r in lognormal_graph(spark, 500, seed=9, partitions=1).collect())
    b = sorted(tuple(r) for r in lognormal_graph(spark, 500, seed=9, partitions=13).collect())
    assert a == b


def test_text_table_keeps_null_rows_and_carriage_returns(spark, scratch):
    create_text_table(spark, "odd_rows", [("name", "string")], f"{scratch}/odd")
    rows = [(None,), ("a\rb",), ("",), (" c ",), ("N",)]
    spark.createDataFrame(rows, "name string").write.insertInto("odd_rows")
    found = [r["name"] for r in spark.table("odd_rows").collect()]
    drop_table(spark, "odd_rows")
    assert len(found) == 5 and found.count(None) == 1 and {"a\rb", " c ", "N"} <= set(found)
