"""Popular searches and provider rankings on Spark.

From raw search-request records (a message topic or its parquet export) the
library finds the most popular first-page searches of every sliding window,
looks up the recorded ranked results of those searches, counts how often each
provider appears at each result position, and publishes one JSON ranking
report per provider type and window.

Layout:

* ``rankscope.sources``   – declared-schema readers and sinks (files, topics).
* ``rankscope.functions`` – column expressions (token matching, decoding,
  provider rules, XML and JSON shapes) used by the operators.
* ``rankscope.operators`` – DataFrame -> DataFrame steps that compose with
  ``DataFrame.transform``; the same functions serve batch and streaming.
* ``rankscope.plans``     – jobs and named queries over a folder of tables.
* ``rankscope.streaming`` – Structured Streaming forms of the jobs.
"""

from rankscope.config import RankingConfig

__all__ = ["RankingConfig"]
