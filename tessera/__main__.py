"""Command-line entry point for the file-to-file jobs.

    python -m tessera color-histogram-text <input> <output>

On a cluster, ship the package and submit this file:

    spark-submit --py-files tessera.zip --conf spark.checkpoint.dir=<shared> \\
        tessera/__main__.py component-sizes <input> <output>

Each job reads its input paths, writes its output path and prints a
one-line summary.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import graphs, histograms, joins

JOBS = {
    "color-histogram-text": (
        "strict pixel text -> 'channel intensity<TAB>count' lines ordered by key",
        ["input", "output"],
        lambda spark, a: histograms.color_histogram_text_job(spark, a.input, a.output),
    ),
    "dataflow-histogram": (
        "lenient pixel text -> 'channel intensity count' lines",
        ["input", "output"],
        lambda spark, a: histograms.dataflow_histogram_job(spark, a.input, a.output),
    ),
    "component-sizes": (
        "adjacency text -> five-round labels with snapshots -> 'label<TAB>size' lines",
        ["input", "output"],
        lambda spark, a: graphs.component_sizes_job(spark, a.input, a.output),
    ),
    "component-sizes-declared": (
        "adjacency text -> five-round labels over declared vertices -> '(label,size)' lines",
        ["input", "output"],
        lambda spark, a: graphs.component_sizes_declared_only_job(spark, a.input, a.output),
    ),
    "employee-department-join": (
        "employee and department Parquet tables -> 'employee department' lines",
        ["employees", "departments", "output"],
        lambda spark, a: joins.employee_department_join_job(spark, a.employees, a.departments, a.output),
    ),
    "untyped-join": (
        "employee and department comma text -> 'employee,department,address' lines",
        ["employees", "departments", "output"],
        lambda spark, a: joins.untyped_join_job(spark, a.employees, a.departments, a.output),
    ),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a tessera file-to-file job.")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (help_text, params, _) in JOBS.items():
        p = sub.add_parser(name, help=help_text)
        for param in params:
            p.add_argument(param)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    try:
        result = JOBS[args.job][2](spark, args)
        print(f"{args.job}: {result.count()} result rows")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
