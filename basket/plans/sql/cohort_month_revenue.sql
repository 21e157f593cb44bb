-- Revenue and distinct buying clients per acquisition cohort and month.
WITH p AS (
  SELECT client_id, CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month, total_price
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (SELECT client_id, MIN(month) AS cohort FROM p GROUP BY client_id)
SELECT CAST(f.cohort AS TIMESTAMP) AS cohort, CAST(p.month AS TIMESTAMP) AS month,
       CAST(SUM(p.total_price) AS DECIMAL(20,2)) AS revenue, COUNT(DISTINCT p.client_id) AS unique_clients_count
FROM p JOIN f USING (client_id) GROUP BY 1, 2
