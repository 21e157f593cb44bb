-- Days of 2025-01-01 .. 2025-03-31 with no request, or with a page that never got a usable answer.
WITH days AS (
  SELECT CAST(d AS DATE) AS source_date
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) AS t(d)
), f AS (
  SELECT source_date, page,
         COALESCE(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END, false) AS usable
  FROM feed_fetches
  WHERE source_date >= DATE '2025-01-01' AND source_date < DATE '2025-04-01'
), pages AS (
  SELECT source_date, page, COUNT(*) AS requests, bool_or(usable) AS answered FROM f GROUP BY 1, 2
), per_day AS (
  SELECT source_date, SUM(requests) AS requests, COUNT(*) FILTER (WHERE NOT answered) AS without_answer
  FROM pages GROUP BY 1
)
SELECT d.source_date, CAST(COALESCE(p.requests, 0) AS BIGINT) AS requests,
       CAST(COALESCE(p.without_answer, 0) AS BIGINT) AS pages_without_answer
FROM days d LEFT JOIN per_day p USING (source_date)
WHERE p.requests IS NULL OR p.without_answer > 0
