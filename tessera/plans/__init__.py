"""End-to-end jobs over a folder of Parquet tables or over text files.

Functions taking ``(spark, data_dir)`` read the named tables from
``data_dir`` and return the job's result; functions taking explicit input
and output paths are the file-to-file jobs a scheduler would run.
"""
