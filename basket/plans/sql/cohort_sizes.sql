-- Clients per monthly cohort and their revenue in the cohort month.
WITH p AS (
  SELECT client_id, CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month, total_price
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (SELECT client_id, MIN(month) AS cohort FROM p GROUP BY client_id)
SELECT f.cohort, COUNT(DISTINCT f.client_id) AS clients,
       CAST(SUM(CASE WHEN p.month = f.cohort THEN p.total_price END) AS DECIMAL(20,2)) AS first_month_revenue
FROM p JOIN f USING (client_id) GROUP BY 1
