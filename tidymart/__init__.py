"""tidymart: turn six dirty retail sources into a checked star schema and report on it.

Everything is a Spark DataFrame or Column function:

* ``tidymart.functions``  column expressions (null tokens, phones, weights, dates, money)
* ``tidymart.operators``  table transforms, the six cleaners, data-quality checks,
  a distributed global ``lead``
* ``tidymart.sources``    readers for the raw sources (files, JDBC, REST, documents)
  and the versioned warehouse sink
* ``tidymart.plans``      the load, the business reports and the analyses
* ``tidymart.streaming``  incremental loads and running totals with Structured Streaming
* ``tidymart.jobs``       one ``(spark, source_dir) -> DataFrame`` entry point per job
"""

__version__ = "0.1.0"
