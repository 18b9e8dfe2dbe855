-- Long-form points of every document in an index matching crypto-rates*:
-- one row per document and symbol, with the document time in epoch ms.
SELECT d.index_name, d.doc_id, d.currency, e.key AS symbol, e.value AS rate,
       epoch_ms(TRY_CAST(trim(d."timestamp") AS TIMESTAMPTZ)) AS ts_ms
FROM rate_documents AS d, unnest(map_entries(d.rates)) AS u(e)
WHERE starts_with(d.index_name, 'crypto-rates')
