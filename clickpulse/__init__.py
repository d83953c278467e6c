"""clickpulse: purchase and page-view counts per item over time windows, on Spark.

The package turns an online store's clickstream (a Kafka topic of JSON
behaviour events, or typed backfill files) into per-item window counts and
publishes them as three search-index feeds: every window (``idx_full``),
windows with purchases (``idx_bay``) and windows with page views
(``idx_show``).

Layout:

* ``sources``   -- readers for the topic (Kafka or a file replay of it) and tables.
* ``functions`` -- column expressions: payload decoding, window bounds, documents.
* ``operators`` -- ``DataFrame -> DataFrame`` steps shared by batch and streaming.
* ``sinks``     -- search-index bulk writer, file index store, partitioned files.
* ``streaming`` -- Structured Streaming jobs (the live counting job and friends).
* ``plans``     -- named jobs over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
