"""shopstream: clickstream and commerce analytics on Spark SQL and Structured Streaming.

Operators are plain functions ``DataFrame -> DataFrame`` that take column names and
parameters (``shopstream.operators``).  Sources parse raw feeds (``shopstream.sources``),
column helpers live in ``shopstream.functions``, sinks and streaming jobs in
``shopstream.streaming``, and ``shopstream.plans`` wires operators into named reports
that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
