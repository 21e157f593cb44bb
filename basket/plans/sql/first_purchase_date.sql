-- First purchase date per client within the period.
SELECT client_id, MIN(CAST(purchase_datetime AS DATE)) AS purchase_min_date
FROM purchase_history
WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY client_id
