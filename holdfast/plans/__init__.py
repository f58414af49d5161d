"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its result as a
DataFrame. Jobs that publish output also take ``output_dir``; if it is omitted, they write to a
new directory in shared storage. Each ``*_sql`` module is a plain DuckDB SQL reference
implementation of its sibling module, which the tests compare results against.
"""
