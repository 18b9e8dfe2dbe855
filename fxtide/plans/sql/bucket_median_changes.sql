-- Change of each symbol's hourly median from the previous bucket, over the
-- gap-filled series.
WITH points AS (
  SELECT e.key AS symbol, e.value AS rate,
         epoch_ms(TRY_CAST(trim(d."timestamp") AS TIMESTAMPTZ)) AS ts_ms
  FROM rate_documents AS d, unnest(map_entries(d.rates)) AS u(e)
  WHERE starts_with(d.index_name, 'crypto-rates')
),
stats AS (
  SELECT symbol, (ts_ms // 3600000) * 3600000 AS bucket_ms, sum(rate) AS rate_sum,
         quantile_cont(rate, 0.5) AS rate_median, count(*) AS n_points
  FROM points
  WHERE ts_ms IS NOT NULL AND isfinite(rate)
  GROUP BY ALL
),
grid AS (
  SELECT s.symbol, b.bucket_ms
  FROM (SELECT DISTINCT symbol FROM stats) AS s,
       (SELECT unnest(generate_series(min(bucket_ms), max(bucket_ms), 3600000)) AS bucket_ms FROM stats) AS b
),
filled AS (
SELECT g.symbol, g.bucket_ms, coalesce(s.rate_sum, 0.0) AS rate_sum, s.rate_median,
       coalesce(s.n_points, 0) AS n_points
FROM grid AS g LEFT JOIN stats AS s USING (symbol, bucket_ms)
)
SELECT symbol, bucket_ms,
       rate_median - lag(rate_median) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS median_diff
FROM filled
