-- Documents per search index and UTC day of their time, with whether the
-- dashboard's index pattern crypto-rates* matches the index.
SELECT index_name,
       CAST(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day,
       starts_with(index_name, 'crypto-rates') AS matched,
       count(*) AS n_docs
FROM rate_documents
GROUP BY ALL
