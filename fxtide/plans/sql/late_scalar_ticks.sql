-- Scalar ticks below the event-time watermark at their arrival: the largest
-- tick time among earlier arrivals minus one minute.
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition" AS src_partition, "offset" AS seq,
         "timestamp" AS broker_ts, decode(value) AS txt
  FROM scalar_messages
  WHERE value IS NOT NULL
),
typed AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) END = 'OBJECT', false) AS is_object
  FROM msgs
),
checked AS (
  SELECT *, is_object
         AND coalesce(CASE WHEN is_object THEN json_type(txt, '$.currency') END = 'VARCHAR', false)
         AND coalesce(CASE WHEN is_object THEN json_type(txt, '$.rate') END IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
         AND coalesce(CASE WHEN is_object THEN json_type(txt, '$.timestamp') END IN ('BIGINT', 'UBIGINT'), false)
         AS complete
  FROM typed
),
decoded AS (
  SELECT src_partition, seq, broker_ts,
         CASE WHEN complete THEN json_extract_string(txt, '$.currency') END AS currency,
         CASE WHEN complete THEN CAST(json_extract(txt, '$.rate') AS DOUBLE) END AS rate,
         CASE WHEN complete THEN CAST(json_extract(txt, '$.timestamp') AS BIGINT) END AS "timestamp",
         CASE WHEN NOT is_object THEN 'decode' WHEN NOT complete THEN 'missing' END AS error
  FROM checked
),
seen AS (
  SELECT *, max("timestamp") OVER (ORDER BY broker_ts, src_partition, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark_ms
  FROM decoded
  WHERE error IS NULL
)
SELECT src_partition, seq, currency, "timestamp", watermark_ms, watermark_ms - "timestamp" AS lateness_ms
FROM seen
WHERE "timestamp" < watermark_ms
