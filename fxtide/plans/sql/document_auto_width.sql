-- The automatic bucket width for the documents' time range (smallest time to
-- largest time plus 1 ms), aiming at about fifty buckets, and how many
-- epoch-aligned buckets of that width meet the range.
WITH docs AS (
  SELECT epoch_ms(TRY_CAST(trim("timestamp") AS TIMESTAMPTZ)) AS t
  FROM rate_documents
  WHERE starts_with(index_name, 'crypto-rates')
),
span AS (SELECT min(t) AS start_ms, max(t) + 1 AS end_ms FROM docs WHERE t IS NOT NULL),
chosen AS (
  -- Steps: 1, 5, 10, 30 s; 1, 5, 10, 30 min; 1, 3, 12 h; 1, 7, 30, 365 days.
  SELECT start_ms, end_ms,
         coalesce(list_min(list_filter(
           [1000, 5000, 10000, 30000, 60000, 300000, 600000, 1800000, 3600000, 10800000, 43200000,
            86400000, 604800000, 2592000000, 31536000000],
           lambda s: (end_ms - start_ms) / s <= 50)), 31536000000) AS width_ms
  FROM span
)
SELECT start_ms, end_ms, width_ms,
       ((end_ms - 1) // width_ms - start_ms // width_ms) + 1 AS n_buckets
FROM chosen
