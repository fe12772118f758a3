"""riverbend: batch and streaming data jobs written as Spark DataFrame plans.

The package is organised by role:

* ``functions`` - column expressions (splitters, date parsing, log parsing,
  English term analysis, nearest-centroid lookup).
* ``sources`` - readers and writers at the edges: tables, delimited and text
  folders, JDBC, message topics, wide-column cell tables.
* ``operators`` - reusable DataFrame-to-DataFrame operators (joins, grouped
  extremes, top-k, table changes, compaction, sequences, k-means, sketches).
* ``plans`` - the end-to-end jobs; each exposes ``*(spark, tables_dir)``
  functions that read the named tables and return the job's result.
* ``streaming`` - Structured Streaming jobs over message topics and folders.
"""

__all__ = ["session"]
