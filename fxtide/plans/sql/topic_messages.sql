-- The rates topic from the earliest offset, each message position once.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM rate_messages
