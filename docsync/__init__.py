"""docsync: keep nested, searchable film documents in step with a normalised catalogue.

The library is a set of plain functions from Spark DataFrames to DataFrames:

* ``sources``    read the catalogue and the search-side tables with fixed schemas;
* ``operators``  change capture, fan-out, document building, validation, bulk encoding,
                 catalogue checks, text analysis and search;
* ``plans``      whole jobs: full rebuild, incremental sync cycles, passes, restarts;
* ``streaming``  the same work driven by Structured Streaming over the change log;
* ``functions``  small per-value helpers (stemmers, word lists) used inside Spark tasks;
* ``jobs``       one ``(spark, data_dir)`` function per named job, reading parquet tables.
"""

__all__ = ["session", "jobs"]
