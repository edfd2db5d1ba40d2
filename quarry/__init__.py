"""quarry: Spark-native analytics for service logs, server logs, text and message streams.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and prune columns down to the scan,
and every job runs as ordinary Spark stages on any cluster size.

Subpackages
-----------
sources    table readers with explicit schemas, settings, text-line sources
functions  column expressions (field cutting, client parsing, tokens, bigrams)
operators  DataFrame operators (KPIs, exceptions, text, Naive Bayes, vectors, sinks)
plans      named queries taking ``(spark, data_dir)`` and returning a DataFrame
streaming  Structured Streaming jobs with checkpointed progress and state
"""

__version__ = "0.1.0"
