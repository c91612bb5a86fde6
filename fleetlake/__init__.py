"""fleetlake: turn line-delimited JSON event feeds into typed, partitioned, queryable tables.

The library is a set of DataFrame-to-DataFrame operators driven by declarative
table models.  Every operator is expressed with Spark's built-in DataFrame API so
that Catalyst plans it and the work runs distributed on the executors.

Layout:
    fleetlake.models      table models, validation, read schemas
    fleetlake.session     session settings and the shared working folder
    fleetlake.sources     raw-zone readers and envelope parsing
    fleetlake.functions   column-level casts and geometry expressions
    fleetlake.operators   the transform and the analytic operators
    fleetlake.sinks       dataset writers and the catalog
    fleetlake.plans       jobs over a folder of input tables
    fleetlake.streaming   Structured Streaming versions of the loads and reports
"""

__version__ = "0.1.0"
