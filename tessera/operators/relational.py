"""Relational operators over employee and department style tables.

Join strategy is left to Spark: with adaptive execution on, a side whose
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``
is broadcast, otherwise a sort-merge join runs and skewed keys (one
department may hold a large share of all employees) are split by the
adaptive skew-join rule.  Nothing here forces a broadcast of a table whose
size is not known to be bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Inner join on ``left.left_key = right.right_key``.

    ``columns`` lists ``(side, column, alias)`` with side ``"left"`` or
    ``"right"``; both sides may share column names.  NULL keys never match
    and duplicate keys multiply, as in SQL."""
    lhs, rhs = left.alias("__l"), right.alias("__r")
    joined = lhs.join(rhs, F.col(f"__l.{left_key}") == F.col(f"__r.{right_key}"), "inner")
    prefix = {"left": "__l", "right": "__r"}
    return joined.select(*[F.col(f"{prefix[s]}.{c}").alias(a) for s, c, a in columns])


def employee_department(employees: DataFrame, departments: DataFrame, key: str = "dno") -> DataFrame:
    """``(employee, department)`` names for each pair sharing a department number."""
    return equi_join(
        employees,
        departments,
        key,
        key,
        [("left", "name", "employee"), ("right", "name", "department")],
    )


def group_rows(df: DataFrame, key: str, fields: Sequence[str], name: str = "members") -> DataFrame:
    """One row per key (NULL its own group) with a bag of the group's rows.

    The bag holds ``struct(fields)`` in ascending binary order, NULL fields
    first, repeats kept.  A bag is one row, so it is as large as its group:
    use it where the nested shape is the point, never just to count."""
    packed = F.struct(*[F.col(f) for f in fields])
    return df.groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias(name))


def headcount(
    employees: DataFrame,
    departments: DataFrame,
    key: str = "dno",
    dept_name: str = "name",
) -> DataFrame:
    """``(department, dno, employees)`` for every department row; counts are
    pre-aggregated per key before the join, so only one row per department
    number crosses the shuffle from the employee side."""
    counts = employees.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    d = departments.alias("__d")
    c = counts.alias("__c")
    joined = d.join(c, F.col(f"__d.{key}") == F.col(f"__c.{key}"), "left")
    return joined.select(
        F.col(f"__d.{dept_name}").alias("department"),
        F.col(f"__d.{key}").alias(key),
        F.coalesce(F.col("__c.__n"), F.lit(0)).cast("bigint").alias("employees"),
    )


def unmatched(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key is NULL or equals no key of ``right``."""
    keys = right.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    cond: Column = F.col(key) == F.col("__k")
    return left.join(keys, cond, "left_anti")
