"""Employee and department jobs over Parquet tables and over text files.

``employees(name, dno, address)`` and ``departments(name, dno)``: names are
not unique, department numbers may repeat or be NULL, and one department
may hold a large share of all employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import fresh_dir, table_path
from tessera.operators.people import merge_people
from tessera.operators.relational import employee_department, equi_join, group_rows, headcount, unmatched
from tessera.sources.sinks import write_delimited, write_lines
from tessera.sources.tables import create_text_table, drop_table, load_table
from tessera.sources.text import parse_delimited, read_lines

EMPLOYEE_SCHEMA = (("name", "string"), ("dno", "int"), ("address", "string"))
DEPARTMENT_SCHEMA = (("name", "string"), ("dno", "int"))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "employees"))


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "departments"))


def employee_department_join_job(
    spark: SparkSession, employees_path: str, departments_path: str, output_path: str
) -> DataFrame:
    """Pair each employee with every department sharing its number and write
    'employee department' lines; returns the pairs."""
    pairs = employee_department(spark.read.parquet(employees_path), spark.read.parquet(departments_path))
    write_lines(pairs, output_path, F.concat_ws(" ", "employee", "department").alias("value"))
    return pairs


def employee_department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The join job over the ``employees`` and ``departments`` tables; the
    lines go to a fresh folder and the pairs are returned."""
    return employee_department_join_job(
        spark,
        table_path(data_dir, "employees"),
        table_path(data_dir, "departments"),
        fresh_dir(spark, "employee-department"),
    )


def untyped_join_job(spark: SparkSession, employees_path: str, departments_path: str, output_path: str) -> DataFrame:
    """Load both files as untyped comma text and join on the department
    field as text ('7' matches '7', '07' does not); writes
    'employee,department,address' lines and returns those rows."""
    emp = parse_delimited(
        read_lines(spark, employees_path), [("name", "string"), ("dno", "string"), ("address", "string")], mode="untyped"
    )
    dep = parse_delimited(read_lines(spark, departments_path), [("name", "string"), ("dno", "string")], mode="untyped")
    rows = equi_join(
        emp,
        dep,
        "dno",
        "dno",
        [("left", "name", "employee"), ("right", "name", "department"), ("left", "address", "address")],
    )
    write_delimited(rows, output_path, sep=",")
    return rows


def text_table_join_job(
    spark: SparkSession,
    employees_path: str,
    departments_path: str,
    employees_location: str,
    departments_location: str,
    employee_table: str = "Employee",
    department_table: str = "Department",
) -> DataFrame:
    """Drop, create and load comma-delimited text tables of employees and
    departments, then join them on department number with SQL."""
    for name, schema, location, path in (
        (employee_table, EMPLOYEE_SCHEMA, employees_location, employees_path),
        (department_table, DEPARTMENT_SCHEMA, departments_location, departments_path),
    ):
        drop_table(spark, name)
        create_text_table(spark, name, schema, location)
        load_table(spark, name, path)
    return spark.sql(
        "SELECT e.name AS employee, d.name AS department "
        "FROM IDENTIFIER(:e) e JOIN IDENTIFIER(:d) d ON e.dno = d.dno",
        args={"e": employee_table, "d": department_table},
    )


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department number's employees as a bag of (name, address)."""
    return group_rows(employees(spark, data_dir), "dno", ["name", "address"])


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department row, zero where none."""
    return headcount(employees(spark, data_dir), departments(spark, data_dir))


def unmatched_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows that no department matches."""
    return unmatched(employees(spark, data_dir), departments(spark, data_dir), "dno")


def unique_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person among the employee records, however spelled."""
    return merge_people(employees(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their own
# names; tests compare the jobs above with them.

EMPLOYEE_DEPARTMENT_SQL = """
SELECT e.name AS employee, d.name AS department
FROM employees e JOIN departments d ON e.dno = d.dno
"""


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.name AS department, d.dno AS dno, COUNT(e.dno) AS employees
FROM departments d LEFT JOIN employees e ON e.dno = d.dno
GROUP BY d.name, d.dno
"""

UNMATCHED_EMPLOYEES_SQL = """
SELECT name, dno, address FROM employees e
WHERE e.dno IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""
