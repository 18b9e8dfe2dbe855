-- Groups of search documents equal in currency, time and rates that were
-- indexed under at least two distinct ids.
WITH docs AS (
  SELECT doc_id, currency, epoch_ms(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ)) AS ts_ms,
         list_sort(map_entries(rates)) AS rates_key
  FROM rate_documents
  WHERE starts_with(index_name, 'crypto-rates')
)
SELECT currency, ts_ms, count(*) AS n_docs, count(DISTINCT doc_id) AS n_ids,
       list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM docs
WHERE ts_ms IS NOT NULL
GROUP BY currency, ts_ms, rates_key
HAVING count(DISTINCT doc_id) >= 2
