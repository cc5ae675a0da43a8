from tessera.operators.relational import employee_department, equi_join, group_rows, headcount, unmatched
from tessera.sources.text import parse_delimited

EMP = "name STRING, dno INT, address STRING"
DEP = "name STRING, dno INT"


def test_sample_join(spark):
    emp = spark.createDataFrame([("Brandt", 4, "a"), ("Reyes", 4, "b"), ("Haddad", 6, "c")], EMP)
    dep = spark.createDataFrame([("Glazing", 4), ("Masonry", 6)], DEP)
    got = sorted(tuple(r) for r in employee_department(emp, dep).collect())
    assert got == [("Brandt", "Glazing"), ("Haddad", "Masonry"), ("Reyes", "Glazing")]


def test_join_multiplicity_and_nulls(spark):
    emp = spark.createDataFrame(
        [("a", 7, None), ("b", 7, None), ("c", 9, None), ("d", None, None)], EMP
    )
    dep = spark.createDataFrame([("X", 7), ("Y", 7), ("Z", 8), ("N", None)], DEP)
    got = sorted(tuple(r) for r in employee_department(emp, dep).collect())
    assert got == [("a", "X"), ("a", "Y"), ("b", "X"), ("b", "Y")]


def test_untyped_key_matches_as_text(spark):
    # Employee and department lines made up for the test.
    emp = parse_delimited(
        spark.createDataFrame([("Ann,01,x",), ("Bob,1,y",)], "value STRING"),
        [("name", "string"), ("dno", "string"), ("address", "string")],
        mode="untyped",
    )
    dep = parse_delimited(spark.createDataFrame([("One,1",)], "value STRING"), [("name", "string"), ("dno", "string")], mode="untyped")
    rows = equi_join(emp, dep, "dno", "dno", [("left", "name", "employee"), ("right", "name", "department")]).collect()
    assert [tuple(r) for r in rows] == [("Bob", "One")]
    typed = parse_delimited(
        spark.createDataFrame([("Ann,01,x",), ("Bob,1,y",)], "value STRING"),
        [("name", "string"), ("dno", "int"), ("address", "string")],
        mode="lenient",
    )
    typed_dep = parse_delimited(spark.createDataFrame([("One,1",)], "value STRING"), [("name", "string"), ("dno", "int")], mode="lenient")
    assert len(employee_department(typed, typed_dep).collect()) == 2


def test_headcount_lists_every_department(spark):
    emp = spark.createDataFrame([("a", 7, None), ("a", 7, None), ("b", 1, None), ("c", None, None)], EMP)
    dep = spark.createDataFrame([("Logistics", 7), ("Logistics & Supply", 7), ("Empty", 38), ("Unassigned", None)], DEP)
    got = sorted(tuple(r) for r in headcount(emp, dep).collect())
    assert got == [("Empty", 38, 0), ("Logistics", 7, 2), ("Logistics & Supply", 7, 2), ("Unassigned", None, 0)]


def test_unmatched_keeps_null_and_unknown_keys(spark):
    emp = spark.createDataFrame([("a", 7, "x"), ("b", 99, "y"), ("c", None, None), ("c", None, None)], EMP)
    dep = spark.createDataFrame([("X", 7), ("N", None)], DEP)
    got = sorted((tuple(r) for r in unmatched(emp, dep, "dno").collect()), key=str)
    assert got == sorted([("b", 99, "y"), ("c", None, None), ("c", None, None)], key=str)


def test_group_rows_order_and_repeats(spark):
    emp = spark.createDataFrame(
        [("b", 1, "z"), ("a", 1, "y"), ("a", 1, None), ("a", 1, "y"), ("é", 1, None), ("Z", 1, "q"), ("x", None, "w")], EMP
    )
    got = {r["dno"]: [tuple(m) for m in r["members"]] for r in group_rows(emp, "dno", ["name", "address"]).collect()}
    assert got[1] == [("Z", "q"), ("a", None), ("a", "y"), ("a", "y"), ("b", "z"), ("é", None)]
    assert got[None] == [("x", "w")]
