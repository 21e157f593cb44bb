-- Cumulative revenue per cohort client for every month from the cohort month to 2024-12.
WITH p AS (
  SELECT client_id, CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month, total_price
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (SELECT client_id, MIN(month) AS cohort FROM p GROUP BY client_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1),
rev AS (SELECT f.cohort, p.month, SUM(p.total_price) AS revenue FROM p JOIN f USING (client_id) GROUP BY 1, 2),
grid AS (
  SELECT s.cohort, CAST(m AS DATE) AS month, s.cohort_size
  FROM sizes s, generate_series(CAST(s.cohort AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS t(m)
), c AS (
  SELECT g.cohort, g.month, g.cohort_size,
         SUM(COALESCE(r.revenue, 0)) OVER (PARTITION BY g.cohort ORDER BY g.month) AS cum
  FROM grid g LEFT JOIN rev r ON r.cohort = g.cohort AND r.month = g.month
)
SELECT cohort, month, CAST(cum AS DECIMAL(20,2)) AS cumulative_revenue, cohort_size,
       CAST(CAST((2 * CAST(cum * 100 AS HUGEINT) + cohort_size) // (2 * cohort_size) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS ltv
FROM c
