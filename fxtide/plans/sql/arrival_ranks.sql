-- Position of each valid tick among its currency's ticks in arrival order.
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition" AS src_partition, "offset" AS seq,
         "timestamp" AS broker_ts, decode(value) AS txt
  FROM rate_messages
  WHERE value IS NOT NULL
),
typed AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT', false) AS is_object
  FROM msgs
),
fields AS (
  SELECT *,
         CASE WHEN is_object THEN json_type(txt, '$.rates') END AS rates_type,
         CASE WHEN is_object THEN json_type(txt, '$.currency') END AS currency_type,
         CASE WHEN is_object THEN json_type(txt, '$.timestamp') END AS ts_type
  FROM typed
),
decoded AS (
  -- A payload decodes when it is one JSON object whose rates, if present,
  -- is an object or null. The currency is its text (a number as its text);
  -- the time is an integer, numeric text or a fraction truncated, else 0.
  SELECT src_partition, seq, broker_ts, txt,
         is_object AND coalesce(rates_type, 'NULL') IN ('OBJECT', 'NULL') AS decodes,
         upper(CASE WHEN NOT (is_object AND coalesce(rates_type, 'NULL') IN ('OBJECT', 'NULL')) THEN NULL
                    WHEN currency_type = 'VARCHAR' THEN json_extract_string(txt, '$.currency')
                    WHEN currency_type IS NULL OR currency_type = 'NULL' THEN NULL
                    ELSE CAST(json_extract(txt, '$.currency') AS VARCHAR) END) AS currency,
         coalesce(rates_type = 'OBJECT', false) AS has_rates,
         coalesce(CASE
           WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT)
           WHEN ts_type = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(txt, '$.timestamp') AS DOUBLE)) AS BIGINT)
           WHEN ts_type = 'VARCHAR' THEN TRY_CAST(trunc(coalesce(
             TRY_CAST(trim(json_extract_string(txt, '$.timestamp')) AS DECIMAL(38, 6)),
             TRY_CAST(trim(json_extract_string(txt, '$.timestamp')) AS DOUBLE))) AS BIGINT)
         END, 0) AS "timestamp"
  FROM fields
),
entries AS (
  -- Every rate entry in input order; a repeated symbol keeps its last value.
  SELECT d.src_partition, d.seq, e.key AS symbol, e.id AS pos, e.type AS value_type,
         CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$')
              WHEN e.type = 'NULL' THEN NULL
              ELSE CAST(e.value AS VARCHAR) END AS rate_text
  FROM decoded AS d, json_each(d.txt, '$.rates') AS e
  WHERE d.decodes AND d.has_rates
),
last_entries AS (
  SELECT src_partition, seq, symbol, min(pos) AS first_pos, arg_max(rate_text, pos) AS rate_text,
         arg_max(value_type, pos) AS value_type
  FROM entries
  GROUP BY ALL
),
numbers AS (
  SELECT *, CASE WHEN value_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                 THEN TRY_CAST(trim(rate_text) AS DOUBLE) END AS rate
  FROM last_entries
),
rate_checks AS (
  SELECT src_partition, seq, bool_or(rate IS NULL OR NOT isfinite(rate)) AS bad_rate
  FROM numbers
  GROUP BY ALL
),
checked AS (
  SELECT d.*,
         CASE WHEN NOT d.decodes THEN 'decode'
              WHEN d.currency IS NULL OR d.currency = '' THEN 'currency'
              WHEN NOT d.has_rates THEN 'rates'
              WHEN NOT (d."timestamp" > 0) THEN 'timestamp'
              WHEN coalesce(r.bad_rate, false) THEN 'rate'
         END AS reason
  FROM decoded AS d LEFT JOIN rate_checks AS r USING (src_partition, seq)
),
valid AS (
  SELECT src_partition, seq, broker_ts, epoch_ms(broker_ts) AS broker_ms, currency, "timestamp"
  FROM checked
  WHERE reason IS NULL
),
valid_points AS (
  SELECT v.*, n.symbol, n.rate, n.rate_text, n.first_pos
  FROM valid AS v JOIN numbers AS n USING (src_partition, seq)
)
SELECT currency, src_partition, seq,
       row_number() OVER (PARTITION BY currency ORDER BY broker_ts, src_partition, seq) AS arrival_rank
FROM valid
