"""fxtide: exchange-rate tick processing on Spark.

Decodes, cleans and validates rate snapshots landed from message topics, API
responses, CSV files, a search index export and a time-series write log, and
turns them into window summaries, dashboard series, reports and store loads.
Every operator is a plain ``DataFrame -> DataFrame`` function that works on
batch and streaming DataFrames alike where Spark allows it.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks", "session"]
