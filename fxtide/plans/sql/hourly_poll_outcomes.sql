-- API polls per UTC hour of the fetch and outcome: HTTP error, unparsable
-- body, error object (no data object), data without rates, or good.
WITH typed AS (
  SELECT fetched_at, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object
  FROM rate_responses
),
classified AS (
  SELECT (epoch_ms(fetched_at) // 3600000) * 3600000 AS hour_ms,
         CASE
           WHEN status <> 200 THEN 'http'
           WHEN NOT is_object THEN 'unparsable'
           WHEN coalesce(CASE WHEN is_object THEN json_type(body, '$.data') END, '') <> 'OBJECT' THEN 'error'
           WHEN coalesce(CASE WHEN is_object THEN json_type(body, '$.data.rates') END, '') <> 'OBJECT' THEN 'no_rates'
           ELSE 'ok'
         END AS outcome
  FROM typed
)
SELECT hour_ms, outcome, count(*) AS n_responses
FROM classified
GROUP BY ALL
