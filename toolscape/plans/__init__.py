"""Batch jobs and reports for the catalogue.

Functions that take ``(spark, data_dir)`` are predefined queries over a directory of Parquet tables. Those
that write output accept an optional ``output_dir``, which defaults to a scratch directory.
"""
