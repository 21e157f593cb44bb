-- Rows and revenue per purchase date and load date.
SELECT CAST(purchase_datetime AS DATE) AS purchase_date, CAST(created_at AS DATE) AS load_date,
       COUNT(*) AS rows, CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM purchase_history GROUP BY 1, 2
