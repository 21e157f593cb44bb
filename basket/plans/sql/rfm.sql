-- RFM terciles (1 best) as the dashboard lists them.
WITH m AS (
  SELECT client_id,
         MIN(CAST(purchase_datetime AS DATE)) AS first_order_date,
         DATE '2025-01-01' - MAX(CAST(purchase_datetime AS DATE)) AS recency_days,
         COUNT(DISTINCT CAST(purchase_datetime AS DATE)) AS frequency,
         SUM(total_price) AS monetary
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY client_id
)
SELECT client_id, first_order_date,
       CAST(NTILE(3) OVER (ORDER BY recency_days ASC, client_id ASC) AS INTEGER) AS r,
       CAST(NTILE(3) OVER (ORDER BY frequency DESC, client_id ASC) AS INTEGER) AS f,
       CAST(NTILE(3) OVER (ORDER BY monetary DESC, client_id ASC) AS INTEGER) AS m
FROM m
