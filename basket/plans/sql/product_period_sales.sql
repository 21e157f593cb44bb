-- Monthly units, summed unit discounts and revenue per product.
SELECT product_id,
       CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS period_start,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(discount_per_item) AS DECIMAL(20,2)) AS discount,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS revenue
FROM purchase_history
WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2
