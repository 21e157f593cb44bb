-- Acquisition month per client within the period, as a timestamp.
SELECT client_id, CAST(date_trunc('month', MIN(CAST(purchase_datetime AS DATE))) AS TIMESTAMP) AS cohort
FROM purchase_history
WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY client_id
