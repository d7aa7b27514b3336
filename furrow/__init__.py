"""furrow: farm-operations reporting on Apache Spark.

The package turns the raw tables of a farm-operations database (blocks of land split into
partitions, crop cycles on partitions and the dated actions of each cycle) into the reports a
farm office exports: the land-preparation readiness list, the partition-by-week activity
calendar with its weekly totals and crop legend, and a set of harvest, planning and data-quality
analyses built from the same operators.

Layout:

- ``furrow.sources``: typed scans of the seven source tables (Parquet extracts or JDBC), pass-through
  source queries, and versioned report sinks.
- ``furrow.functions``: Column-level helpers (calendar weeks, labels, colours, display text).
- ``furrow.operators``: reusable DataFrame operators (filters, dimension joins, de-duplication,
  weekly aggregation, calendar grids, intervals, sessions, sketches).
- ``furrow.plans``: one function per report or analysis, from a ``FarmTables`` to a DataFrame.
- ``furrow.streaming``: Structured Streaming versions of the incremental reports.
- ``furrow.jobs``: ``(spark, source, ...)`` entry points that scan, compute and optionally publish.
"""

__version__ = "0.1.0"
