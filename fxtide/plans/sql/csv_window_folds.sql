-- Pairwise fold of parsed CSV tick rates in line order (landing time, file,
-- line number, line id) per trimmed currency and five-minute window.
WITH fields AS (
  SELECT *, string_split(line, ',') AS f FROM csv_tick_lines
),
parsed AS (
  SELECT landed_at, file_name, line_no, line_id,
         regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS currency,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS rate_text,
         regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS ts_text,
         len(f) AS n_fields
  FROM fields
),
good AS (
  SELECT *, TRY_CAST(rate_text AS DOUBLE) AS rate, TRY_CAST(ts_text AS BIGINT) AS ts
  FROM parsed
  WHERE n_fields >= 3
    AND regexp_full_match(rate_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf|infinity)')
    AND regexp_full_match(ts_text, '[+-]?[0-9]+')
)
SELECT currency, ts - (((ts % 300000) + 300000) % 300000) AS window_start_ms,
       list_reduce(list(rate ORDER BY landed_at, file_name, line_no, line_id), lambda a, x: (a + x) / 2) AS rate,
       max(ts) AS "timestamp", count(*) AS n_ticks
FROM good
WHERE rate IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
