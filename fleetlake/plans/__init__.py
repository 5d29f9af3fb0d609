"""Batch jobs, one package per domain.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output also take
an `out_dir`; when rerun with the same directory, they resume from the existing output.
"""
