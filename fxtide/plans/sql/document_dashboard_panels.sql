-- The six dashboard panels over the search documents, all currencies
-- together, with the automatic bucket width for the documents' time range:
-- per bucket the document count, sums of BTC, ETH and LTC, the change of the
-- BTC and ETH medians from the previous bucket and the mean BTC sum of the up
-- to five buckets before. Non-finite rates count as absent.
WITH docs AS (
  SELECT rates, epoch_ms(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ)) AS t
  FROM rate_documents
  WHERE starts_with(index_name, 'crypto-rates')
),
readable AS (
  SELECT t,
         CASE WHEN isfinite(rates['BTC']) THEN rates['BTC'] END AS btc,
         CASE WHEN isfinite(rates['ETH']) THEN rates['ETH'] END AS eth,
         CASE WHEN isfinite(rates['LTC']) THEN rates['LTC'] END AS ltc
  FROM docs
  WHERE t IS NOT NULL
),
width AS (
  -- Steps: 1, 5, 10, 30 s; 1, 5, 10, 30 min; 1, 3, 12 h; 1, 7, 30, 365 days.
  SELECT coalesce(list_min(list_filter(
           [1000, 5000, 10000, 30000, 60000, 300000, 600000, 1800000, 3600000, 10800000, 43200000,
            86400000, 604800000, 2592000000, 31536000000],
           lambda s: (max(t) + 1 - min(t)) / s <= 50)), 31536000000) AS w
  FROM readable
),
per_bucket AS (
  SELECT (t // w) * w AS bucket_ms, count(*) AS doc_count,
         coalesce(sum(btc), 0.0) AS btc_sum, coalesce(sum(eth), 0.0) AS eth_sum, coalesce(sum(ltc), 0.0) AS ltc_sum,
         quantile_cont(btc, 0.5) AS btc_median, quantile_cont(eth, 0.5) AS eth_median
  FROM readable, width
  GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(bucket_ms), max(bucket_ms), any_value(w))) AS bucket_ms
  FROM per_bucket, width
),
filled AS (
  SELECT g.bucket_ms, coalesce(p.doc_count, 0) AS doc_count, coalesce(p.btc_sum, 0.0) AS btc_sum,
         coalesce(p.eth_sum, 0.0) AS eth_sum, coalesce(p.ltc_sum, 0.0) AS ltc_sum, p.btc_median, p.eth_median
  FROM grid AS g LEFT JOIN per_bucket AS p USING (bucket_ms)
)
SELECT bucket_ms, doc_count, btc_sum, eth_sum, ltc_sum,
       btc_median - lag(btc_median) OVER (ORDER BY bucket_ms) AS btc_median_diff,
       eth_median - lag(eth_median) OVER (ORDER BY bucket_ms) AS eth_median_diff,
       avg(btc_sum) OVER (ORDER BY bucket_ms ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS btc_sum_moving_avg
FROM filled
