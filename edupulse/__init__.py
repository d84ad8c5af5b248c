"""edupulse: batch and streaming analytics for an online-learning platform on Apache Spark.

The package turns raw landed logs and captured message streams into a warehouse of
detail tables, dimensions, wide tables and serving tables.  Everything is written with
the DataFrame API so that Catalyst and adaptive query execution plan the work.

Layout:

* ``sources``   - readers for landed log lines, captured topics, JSON files and JDBC.
* ``functions`` - column expressions: typing, masking, dates, IP numbers, percent text.
* ``operators`` - reusable DataFrame operators: record parsing with rejects, latest-row
  selection, range joins, slowly changing history, merges, ranking and sketches.
* ``plans``     - the jobs and queries of the warehouse and of the metrics.
* ``sinks``     - partitioned table writes, versioned table replacement and upserts.
* ``streaming`` - Structured Streaming applications with checkpointed state.
"""

__version__ = "0.1.0"
