-- Latest usable answer (status 200, body a JSON array) per day and page, with all attempts counted.
WITH f AS (
  SELECT *,
         COALESCE(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS usable
  FROM feed_fetches
), ranked AS (
  SELECT *,
         COUNT(*) OVER (PARTITION BY source_date, page) AS attempts,
         ROW_NUMBER() OVER (PARTITION BY source_date, page ORDER BY usable DESC, requested_at DESC, fetch_id DESC) AS rn
  FROM f
)
SELECT source_date, page, fetch_id, requested_at, CAST(json_array_length(body) AS BIGINT) AS records,
       CAST(attempts AS BIGINT) AS attempts
FROM ranked WHERE rn = 1 AND usable
