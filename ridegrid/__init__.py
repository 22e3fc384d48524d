"""ridegrid: Spark jobs for city taxi and for-hire trip records.

The package loads raw monthly trip files into consistently typed tables,
lays those tables out for cheap date-range reads, reports on trips, zones
and data quality, and keeps live ride counts over message feeds. Every job
is a DataFrame plan; nothing passes through the Spark driver row by row.

Layout:

* ``functions``  column expressions: text parsing, dates, durations, keys.
* ``operators``  reusable DataFrame steps: zone lookups, ranking with ties,
  profiles and counts.
* ``sources``    readers: trip tables, CSV files and landed CSV lines,
  external tables, message topics.
* ``sinks``      writers: the Parquet lake, warehouse tables, JDBC, topics.
* ``plans``      whole jobs and reports, each a function returning a DataFrame.
* ``streaming``  Structured Streaming jobs over ride topics.
"""

__version__ = "0.1.0"
