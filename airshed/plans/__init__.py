"""Batch jobs and reports.

Every public job takes ``(spark, tables_dir)``: a session and a folder of
named Parquet tables (see :mod:`airshed.sources.tables`), and returns a
DataFrame. Jobs that write tables put them in a fresh folder under the
session's shared checkpoint folder and return what they read back.
"""
