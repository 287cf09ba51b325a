"""sitepulse: site-metrics and text-stream analytics on Spark.

The package turns raw site messages (JSON events from a message bus) into
daily and all-time counters, leaderboards and validation reports, and runs
word counts, blacklist filtering and keyed-table operations over text and
profile streams.  Every job is a plain ``DataFrame -> DataFrame`` function so
that batch jobs and Structured Streaming share the same logic.

Layout:

* ``functions``  column expressions (dates, 5-second batches, tokens, fields)
* ``sources``    table and stream readers, JDBC and message-bus inputs
* ``operators``  DataFrame operators grouped by domain
* ``sinks``      writers: leaderboard text files, JDBC, message bus, tables
* ``streaming``  Structured Streaming jobs built from the operators
* ``plans``      ready-to-run jobs taking ``(spark, base_dir)``
"""

__version__ = "0.1.0"
