"""Structured Streaming jobs: the store job, window summaries, bucket
aggregates, running folds and stream de-duplication."""
