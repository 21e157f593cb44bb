-- Per product totals and revenue variation over months with sales (two or more).
WITH periods AS (
  SELECT product_id, date_trunc('month', CAST(purchase_datetime AS DATE)) AS period,
         SUM(quantity) AS quantity, SUM(discount_per_item) AS discount, SUM(total_price) AS revenue
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
)
SELECT product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(revenue) AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(discount) AS DECIMAL(20,2)) AS discount,
       COUNT(*) AS active_months,
       CASE WHEN AVG(revenue) > 0 THEN STDDEV_SAMP(revenue) / AVG(revenue) ELSE 1 END AS variation_coefficient
FROM periods
GROUP BY product_id
HAVING COUNT(*) >= 2
