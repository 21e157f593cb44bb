-- Revenue per buying client per cohort and month, rounded half away from zero in integer cents.
WITH p AS (
  SELECT client_id, CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month, total_price
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (SELECT client_id, MIN(month) AS cohort FROM p GROUP BY client_id),
g AS (
  SELECT f.cohort, p.month, SUM(p.total_price) AS revenue, COUNT(DISTINCT p.client_id) AS n
  FROM p JOIN f USING (client_id) GROUP BY 1, 2
)
SELECT CAST(cohort AS TIMESTAMP) AS cohort, CAST(month AS TIMESTAMP) AS month,
       CAST(revenue AS DECIMAL(20,2)) AS revenue, n AS unique_clients_count,
       CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS avg_revenue
FROM g
