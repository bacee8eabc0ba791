"""vaultline: a Data Vault warehouse for a small social network, built on Spark.

The package loads delimited landing files into typed staging tables (bad lines go to
reject tables), derives hash-keyed hubs, links and satellites with repeatable incremental
loads, audits keys and column rules, lays the tables out as partitioned and bucketed
Parquet, and answers community questions such as how many users write in each group
relative to how many were added to it.

Layout:

* ``functions``  column expressions: hash keys, audit columns, calendar tiers, text checks
* ``sources``    readers: staging extracts, landing files, line parsing and validation
* ``operators``  DataFrame transforms: vault loaders, reports, audits, graph and models
* ``sinks``      the warehouse location and table layouts
* ``plans``      whole jobs of the form ``job(spark, data_dir)`` composed from the above
* ``streaming``  Structured Streaming versions of ingest and reporting jobs
"""

__all__ = ["specs"]
