-- Search documents per hourly bucket of their time, all currencies together.
WITH docs AS (
  SELECT epoch_ms(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ)) AS ts_ms
  FROM rate_documents
  WHERE starts_with(index_name, 'crypto-rates')
)
SELECT (ts_ms // 3600000) * 3600000 AS bucket_ms, CAST(NULL AS VARCHAR) AS currency, count(*) AS doc_count
FROM docs
WHERE ts_ms IS NOT NULL
GROUP BY 1
