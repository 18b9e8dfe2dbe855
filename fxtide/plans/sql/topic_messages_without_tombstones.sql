-- Rates-topic messages with a value, each message position once.
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM rate_messages
WHERE value IS NOT NULL
