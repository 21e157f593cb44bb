-- Buyers and revenue per month and normalised gender (M, F, unknown, other), with the share of the month's revenue.
WITH r AS (
  SELECT CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month,
         CASE WHEN gender IS NULL THEN 'unknown'
              WHEN upper(rtrim(gender, ' ')) IN ('M', 'F') THEN upper(rtrim(gender, ' '))
              ELSE 'other' END AS gender,
         client_id, total_price
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), m AS (
  SELECT month, gender, COUNT(DISTINCT client_id) AS buyers, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
  FROM r GROUP BY 1, 2
)
SELECT month, gender, buyers, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE) END AS revenue_share
FROM m
