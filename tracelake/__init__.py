"""tracelake: display-panel traceability on Spark.

Consolidates per-factory inspection feeds into central fact tables, keeps one
master row per panel across process stages with per-column merge rules,
derives panel identifiers at table scale, loads incrementally in batches or as
a stream, and reconciles two versions of a table row by row and column by
column.  Every function is DataFrame in, DataFrame out.
"""

__version__ = "0.1.0"
