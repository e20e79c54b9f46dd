"""sluice: lake-and-warehouse data pipelines written as Spark DataFrame jobs.

The package moves data from raw files, relational tables and event streams to
tables ready for reporting:

* ``sources``   -- readers for landed tables, CSV folders, binary files, JSON
  documents and JDBC tables;
* ``sinks``     -- typed warehouse tables, truncate-and-load, partition-aware
  writes, byte-for-byte file copies and a unique-keyed document store;
* ``functions`` -- column expressions for parsing dirty text, decoding codes
  and cleansing money values;
* ``operators`` -- reusable relational building blocks (size-checked lookups,
  ties-aware top-k, trailing calendar windows, right-closed hopping windows);
* ``plans``     -- the batch jobs and report queries per data domain (taxi
  trips, collisions, images, trades);
* ``streaming`` -- Structured Streaming jobs for the trade stream.
"""

__version__ = "0.1.0"
