"""airshed: air-quality warehouse jobs on Apache Spark.

The package turns nested sensor readings into flat, calendar-tagged rows,
indexes every monitoring station to its nearest ZIP-code centroid, loads
ZIP-tagged facts into a national table and a one-ZIP mart (in batch or as a
Structured Streaming job over landed files), and answers dashboard and report
queries over those facts, such as each reading beside the mean of the same ISO
week in a baseline year.

Every job is a plain DataFrame program: Catalyst plans it, and Python only
describes it. Modules:

- ``sources``: table, NDJSON, CSV and JDBC readers and writers.
- ``functions``: column expressions (time, distance, message parsing) and
  optional vectorized pandas-UDF equivalents.
- ``operators``: DataFrame -> DataFrame building blocks (normalize,
  validate, nearest-neighbour index, baseline, time series, statistics).
- ``plans``: the batch jobs and reports, each callable as
  ``job(spark, tables_dir)``.
- ``streaming``: file-by-file ingest and streaming aggregates.
"""

__version__ = "0.1.0"
