"""clickledger: an e-commerce clickstream and change-feed warehouse on Spark.

The package turns an app log topic and a database row-change topic into
cleaned facts, dimension tables and windowed summaries.  Every transformation
is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the same code serves batch tables and streams.

Layout:

* ``sources``   readers for the topic tables, the code dictionary and word list
* ``sinks``     writers: per-route folders, keyed changelogs, summary tables
* ``functions`` column expressions: strict JSON checks, UTC+8 calendar helpers,
                search-word splitting
* ``operators`` the transformations (log split, visitor state, trade facts,
                dimensions, summaries, daily reports)
* ``plans``     whole jobs: ``job(spark, data_dir) -> DataFrame``
* ``streaming`` Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
