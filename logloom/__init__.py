"""logloom: batch and streaming analysis of web access logs and plain text on Spark.

The library turns raw access-log lines into tables, sets malformed lines aside,
reports bytes per client and requests per browser family, counts words and
numbers in large text collections, merges partial summaries left by earlier
runs, and writes sorted, delimited and optionally compressed reports.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so Catalyst can prune, push down and pipeline it.

Layout:

* ``logloom.functions`` - column expressions (log-line grammar, size and agent
  rules, log-time reading, tokenizers, report rendering).
* ``logloom.operators`` - table-level operators built from those expressions.
* ``logloom.sources`` - readers and writers (text scan, delimited/Snappy text
  sinks, SequenceFile export, table loading).
* ``logloom.plans`` - ready-made queries over a folder of input tables, and the
  three end-to-end report jobs.
* ``logloom.streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
