-- Keys (trimmed currency, time, symbol) where the time-series store and the
-- search index disagree: held by one side only, or rates differing by more
-- than 1e-9 relative.
WITH masked AS (
  -- Escaped space, comma and equals sign hidden behind control characters,
  -- so that plain splits find only the unescaped separators.
  SELECT write_id, status, sent_at,
         replace(replace(replace(line, '\ ', chr(1)), '\,', chr(2)), '\=', chr(3)) AS m
  FROM point_writes
),
parts AS (
  SELECT *, string_split(m, ' ') AS p FROM masked
),
split_line AS (
  SELECT write_id, status, sent_at, p,
         string_split(p[1], ',') AS head,
         CASE WHEN len(p) >= 2 THEN string_split(p[2], ',') END AS items
  FROM parts
),
checked AS (
  SELECT *,
         replace(replace(replace(head[1], chr(1), ' '), chr(2), ','), chr(3), '=') AS measurement,
         list_transform(head[2:], lambda t: string_split(t, '=')) AS tags,
         list_transform(items, lambda f: string_split(f, '=')) AS fields
  FROM split_line
),
lines AS (
  SELECT *,
         len(p) = 3
         AND len(list_filter(tags, lambda t: replace(replace(replace(t[1], chr(1), ' '), chr(2), ','), chr(3), '=') = 'currency' AND len(t) >= 2)) >= 1
         AND NOT list_bool_or(list_transform(tags, lambda t: len(t) < 2))
         AND length(p[2]) > 0
         AND NOT list_bool_or(list_transform(fields, lambda f: len(f) < 2 OR length(f[1]) = 0))
         AND regexp_full_match(p[3], '-?[0-9]+') AS ok
  FROM checked
),
good AS (
  SELECT write_id, status, sent_at, measurement,
         replace(replace(replace(
           list_last(list_transform(list_filter(tags, lambda t: replace(replace(replace(t[1], chr(1), ' '), chr(2), ','), chr(3), '=') = 'currency'),
                                    lambda t: list_aggregate(t[2:], 'string_agg', '='))),
           chr(1), ' '), chr(2), ','), chr(3), '=') AS currency,
         unnest(fields) AS f, TRY_CAST(p[3] AS BIGINT) AS "timestamp"
  FROM lines
  WHERE coalesce(ok, false)
),
points AS (
  SELECT write_id, status, sent_at, measurement, currency,
         replace(replace(replace(f[1], chr(1), ' '), chr(2), ','), chr(3), '=') AS symbol,
         replace(replace(replace(list_aggregate(f[2:], 'string_agg', '='), chr(1), '\ '), chr(2), '\,'), chr(3), '\=') AS rate_text,
         "timestamp"
  FROM good
),
parsed AS (
  SELECT write_id, status, sent_at, measurement, currency, symbol, rate_text,
         CASE WHEN isfinite(TRY_CAST(rate_text AS DOUBLE)) THEN TRY_CAST(rate_text AS DOUBLE) END AS rate,
         "timestamp", true AS ok
  FROM points
  UNION ALL
  SELECT write_id, status, sent_at, measurement, NULL, NULL, NULL, NULL, NULL, false
  FROM lines
  WHERE NOT coalesce(ok, false)
),
stored AS (
  SELECT * FROM parsed
  WHERE ok AND status = 204 AND measurement = 'crypto_rates'
    AND write_id NOT IN (SELECT write_id FROM parsed WHERE ok AND rate IS NULL)
),
held AS (
  SELECT currency, "timestamp", symbol,
         arg_max({'rate_text': rate_text, 'rate': rate, 'write_id': write_id}, (sent_at, write_id)) AS w
  FROM stored
  GROUP BY ALL
),
point_side AS (
  SELECT trim(currency) AS currency, "timestamp", symbol, max(w.rate) AS point_rate FROM held GROUP BY ALL
),
doc_side AS (
  SELECT trim(d.currency) AS currency, epoch_ms(TRY_CAST(trim(d."timestamp") AS TIMESTAMPTZ)) AS "timestamp",
         e.key AS symbol, max(e.value) AS doc_rate
  FROM rate_documents AS d, unnest(map_entries(d.rates)) AS u(e)
  WHERE starts_with(d.index_name, 'crypto-rates') AND TRY_CAST(trim(d."timestamp") AS TIMESTAMPTZ) IS NOT NULL
  GROUP BY ALL
),
joined AS (
  SELECT coalesce(p.currency, d.currency) AS currency, coalesce(p."timestamp", d."timestamp") AS "timestamp",
         coalesce(p.symbol, d.symbol) AS symbol, p.point_rate, d.doc_rate,
         p.currency IS NOT NULL AS has_p, d.currency IS NOT NULL AS has_d
  FROM point_side AS p FULL OUTER JOIN doc_side AS d
    ON p.currency = d.currency AND p."timestamp" = d."timestamp" AND p.symbol = d.symbol
)
SELECT currency, "timestamp", symbol,
       CASE WHEN NOT has_d THEN 'points_only' WHEN NOT has_p THEN 'documents_only' ELSE 'differ' END AS status,
       point_rate, doc_rate
FROM joined
WHERE NOT has_d OR NOT has_p
   OR NOT coalesce(abs(point_rate - doc_rate) <= 1e-9 * greatest(abs(point_rate), abs(doc_rate)), false)
