"""tablemove: move tables between catalogs with Spark and prove nothing was lost.

The package is organised by what a data team touches:

* ``sources``    read the control tables (catalog listing, storage listing,
                 access log, manifest, ledger) with declared schemas;
* ``functions``  column expressions shared by many jobs (name resolution,
                 table properties, path prefixes, comparable row values);
* ``operators``  DataFrame-level building blocks: catalog transfers (sync,
                 clone, convert, compact), reconciliation, keyed upserts and
                 iterative graph walks;
* ``plans``      the jobs themselves, each a function of ``(spark, root)``
                 returning a DataFrame;
* ``streaming``  Structured Streaming jobs over the access log and the
                 catalog change feed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
