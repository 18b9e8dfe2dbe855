-- Exact median (interpolated for an even count) of each symbol's finite
-- rates per hourly bucket.
WITH points AS (
  SELECT e.key AS symbol, e.value AS rate,
         epoch_ms(TRY_CAST(trim(d."timestamp") AS TIMESTAMPTZ)) AS ts_ms
  FROM rate_documents AS d, unnest(map_entries(d.rates)) AS u(e)
  WHERE starts_with(d.index_name, 'crypto-rates')
)
SELECT symbol, (ts_ms // 3600000) * 3600000 AS bucket_ms, quantile_cont(rate, 0.5) AS rate_median,
       count(*) AS n_points
FROM points
WHERE ts_ms IS NOT NULL AND isfinite(rate)
GROUP BY ALL
