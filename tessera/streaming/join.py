"""Enrich a stream of employee records with department names.

Employees arrive as Parquet files in a folder; departments are a static
table.  Each micro-batch is joined to the departments (a stream-static
inner join: no state, since the static side is complete) and appended to
a Parquet table by the file sink.  The sink's commit log and the query
checkpoint make the output exactly-once: a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def run_employee_department_stream(
    spark: SparkSession,
    employees_dir: str,
    employees_schema: StructType,
    departments: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    key: str = "dno",
) -> DataFrame:
    """Append ``(employee, department, dno)`` rows for every employee file
    now in ``employees_dir``; return the whole output table."""
    reader = spark.readStream.schema(employees_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    emp = reader.parquet(employees_dir).alias("__e")
    dep = departments.select(F.col("name").alias("__dname"), F.col(key).alias("__dkey"))
    joined = emp.join(dep, F.col(f"__e.{key}") == F.col("__dkey"), "inner").select(
        F.col("__e.name").alias("employee"),
        F.col("__dname").alias("department"),
        F.col(f"__e.{key}").alias(key),
    )
    query = (
        joined.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return spark.read.parquet(output)
