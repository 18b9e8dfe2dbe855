"""DataFrame operators: tick cleaning, windows, dashboard series, reports."""
