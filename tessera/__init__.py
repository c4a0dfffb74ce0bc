"""tessera: Spark-native statistics, sketches, sparse linear algebra and link-graph ranking.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, joins, aggregations, windows and Structured Streaming, so that
Catalyst plans the work and the data never passes through the driver.

Subpackages
-----------
functions  column expressions: integer validation, exact means, Flajolet-Martin ranks
sources    typed table readers, text-line parsers with quarantine, text writers
operators  graph, linear-algebra, statistics, sketch and ranking operators
plans      end-to-end jobs: power iteration and the jobs built on it, text ingestion
streaming  windowed stream statistics, de-duplicating ingest and idempotent sinks
"""

__version__ = "0.1.0"
