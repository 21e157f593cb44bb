-- Tie-inclusive running units from the top product down, and its share.
WITH periods AS (
  SELECT product_id, date_trunc('month', CAST(purchase_datetime AS DATE)) AS period, SUM(quantity) AS quantity
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), stats AS (
  SELECT product_id, SUM(quantity) AS total_quantity FROM periods GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT product_id, CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(SUM(total_quantity) OVER (ORDER BY total_quantity DESC) AS BIGINT) AS cumulative_quantity,
       CAST(SUM(total_quantity) OVER (ORDER BY total_quantity DESC) AS DOUBLE)
         / CAST(SUM(total_quantity) OVER () AS DOUBLE) AS quantity_share
FROM stats
