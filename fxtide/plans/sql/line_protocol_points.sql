-- The write log's line-protocol text as long-form points, one row per field
-- of a well-formed line and one row for any other line.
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
)
SELECT write_id, status, measurement, currency, symbol, rate_text, rate, "timestamp", ok FROM parsed
