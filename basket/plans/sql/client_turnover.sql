-- Clients that buy in the 7, 30 and 90 days up to each day of 2023 and 2024, against the same number of days before.
WITH bought AS (
  SELECT DISTINCT client_id, CAST(purchase_datetime AS DATE) AS d FROM purchase_history
), grid AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day, w
  FROM (SELECT unnest([7, 30, 90]) AS w)
), firsts AS (
  SELECT client_id, MIN(d) AS first_day FROM bought GROUP BY 1
), seen AS (
  SELECT day, w, client_id, bool_or(d > day - w) AS now, bool_or(d <= day - w) AS earlier
  FROM grid JOIN bought ON d BETWEEN day - 2 * w + 1 AND day GROUP BY ALL
)
SELECT day, CAST(w AS INTEGER) AS window_days,
       COUNT(*) FILTER (now) AS active,
       COUNT(*) FILTER (now AND first_day > day - w) AS new_clients,
       COUNT(*) FILTER (now AND earlier) AS retained,
       COUNT(*) FILTER (now AND NOT earlier AND first_day <= day - w) AS returned,
       COUNT(*) FILTER (earlier AND NOT now) AS lost
FROM grid LEFT JOIN (seen JOIN firsts USING (client_id)) USING (day, w)
GROUP BY ALL
