-- Every document of an index matching crypto-rates*, with its time parsed
-- from ISO-8601 text (null when unreadable).
SELECT doc_id, index_name, currency, rates, "timestamp", TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) AS ts
FROM rate_documents
WHERE starts_with(index_name, 'crypto-rates')
