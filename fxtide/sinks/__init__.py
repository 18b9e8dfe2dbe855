"""Writers for the downstream stores: text folders, topics, the time-series
store, the search index and relational tables."""
