"""roomreel: student-housing intake and film-rental analytics on Apache Spark.

The package is organised by role:

* ``sources``   -- readers for stored tables and raw JSON intake files.
* ``functions`` -- Column-level building blocks (ages, elapsed hours, value text, ranks).
* ``operators`` -- reusable DataFrame operators (deduplication, attribution, validation,
  the file-by-file load plan, arrival-order scans).
* ``plans``     -- the reports and checks themselves, each a function from DataFrames to a DataFrame.
* ``sinks``     -- JSON and XML exports.
* ``streaming`` -- Structured Streaming versions of the feed-driven jobs.
* ``jobs``      -- entry points that read a folder of tables and run one job end to end.
"""

__version__ = "0.1.0"
