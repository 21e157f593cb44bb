-- Recency (to 2025-01-01), distinct purchase days and spend per client.
SELECT client_id,
       MIN(CAST(purchase_datetime AS DATE)) AS first_order_date,
       MAX(CAST(purchase_datetime AS DATE)) AS last_order_date,
       CAST(DATE '2025-01-01' - MAX(CAST(purchase_datetime AS DATE)) AS INTEGER) AS recency_days,
       COUNT(DISTINCT CAST(purchase_datetime AS DATE)) AS frequency,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS monetary
FROM purchase_history
WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY client_id
