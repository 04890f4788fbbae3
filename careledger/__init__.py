"""careledger: Spark jobs over a registry of care providers.

The registry holds legal entities (corporations), the sites they run
(facilities) and their yearly accounts.  The package loads and cleans raw
registry, master and financial files, merges them into keyed tables, links
unowned sites to their operators by name similarity, and reports revenue,
capacity and service mix by year, region and service type.  Operational
data of the serving API (request logs, scraped gauges, load-run logs) is
turned into rates, percentiles and alert episodes, in batch or as streams.

Layout:

- ``sources``   readers and writers of stored tables and raw files
- ``functions`` column expressions (cleansing, parsing, labels, scoring)
- ``operators`` DataFrame-to-DataFrame building blocks
- ``plans``     named jobs: ``job(spark, root, **params) -> DataFrame``
- ``streaming`` Structured Streaming versions of the log and ingest jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
