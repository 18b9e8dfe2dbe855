"""Expected results, as SQL, of jobs whose result plain SQL can state.

Each statement reads the landed tables as views under their own names
(``rate_documents``, ``scalar_messages`` ...) and is written for DuckDB, an
engine independent of Spark, so that tests can compare a job's result with
a second implementation. The statements live beside the jobs in ``sql/``,
one file each, named for what they compute.
"""

from __future__ import annotations

import os

_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

#: Job name to the file holding the SQL that states its result.
EXPECTED_FILES = {
    "read_rate_topic": "topic_messages.sql",
    "drop_tombstones": "topic_messages_without_tombstones.sql",
    "response_error_report": "hourly_poll_outcomes.sql",
    "index_day_counts": "index_day_counts.sql",
    "validate_ticks": "checked_ticks.sql",
    "currency_bucket_counts": "valid_tick_hour_counts.sql",
    "symbol_coverage": "symbol_shares.sql",
    "latest_rates_snapshot": "latest_symbol_rates.sql",
    "missing_bucket_report": "five_minute_gaps.sql",
    "currency_arrival_order": "arrival_ranks.sql",
    "invalid_tick_report": "daily_rejections.sql",
    "symbol_window_fold": "symbol_window_folds.sql",
    "rate_dashboard_from_messages": "tick_dashboard_panels.sql",
    "iso_tick_times": "tick_iso_times.sql",
    "ticks_in_time_range": "valid_ticks_all_times.sql",
    "numeric_tick_rates": "numeric_rates.sql",
    "quarantine_bad_messages": "quarantined_messages.sql",
    "dedupe_replayed_ticks": "first_of_resends.sql",
    "scan_rate_indexes": "indexed_documents.sql",
    "auto_interval_width": "document_auto_width.sql",
    "streaming_bucket_aggregates": "minute_bucket_stats.sql",
    "running_pairwise_average": "running_folds.sql",
    "daily_rate_candles": "daily_candles.sql",
    "explode_rate_points": "document_points.sql",
    "bucket_rate_sums": "bucket_rate_sums.sql",
    "bucket_rate_medians": "bucket_rate_medians.sql",
    "fill_empty_buckets": "filled_bucket_series.sql",
    "median_differences": "bucket_median_changes.sql",
    "sum_moving_average": "bucket_sum_moving_average.sql",
    "date_histogram_counts": "document_hour_counts.sql",
    "rate_dashboard": "document_dashboard_panels.sql",
    "duplicate_documents_report": "replayed_document_groups.sql",
    "undelivered_points": "undelivered_lines.sql",
    "parse_point_lines": "line_protocol_points.sql",
    "upsert_timeseries_points": "stored_points.sql",
    "load_points_relational": "relational_points.sql",
    "reconcile_stores": "store_mismatches.sql",
    "csv_window_summaries": "csv_window_folds.sql",
    "decode_scalar_messages": "scalar_ticks.sql",
    "tumbling_window_counts": "scalar_window_counts.sql",
    "window_mean_rates": "scalar_window_means.sql",
    "window_pairwise_fold": "scalar_window_folds.sql",
    "late_ticks_report": "late_scalar_ticks.sql",
}


def expected_sql(job: str) -> str:
    """The SQL stating the result of a job."""
    with open(os.path.join(_FOLDER, EXPECTED_FILES[job]), encoding="utf-8") as f:
        return f.read()


def all_expected_sql() -> dict[str, str]:
    """Every job that has expected SQL, with its statement."""
    return {job: expected_sql(job) for job in EXPECTED_FILES}
