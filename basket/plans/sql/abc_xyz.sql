-- ABC/XYZ by month: tie-inclusive running shares and exact class bounds.
WITH periods AS (
  SELECT product_id, date_trunc('month', CAST(purchase_datetime AS DATE)) AS period,
         SUM(quantity) AS quantity, SUM(discount_per_item) AS discount, SUM(total_price) AS revenue
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), stats AS (
  SELECT product_id,
         SUM(quantity) AS total_quantity,
         SUM(revenue) AS total_revenue,
         SUM(discount) AS discount,
         COUNT(*) AS active_months,
         CASE WHEN AVG(revenue) > 0 THEN STDDEV_SAMP(revenue) / AVG(revenue) ELSE 1 END AS variation_coefficient,
         COUNT(*)::HUGEINT AS n,
         SUM(CAST(revenue * 100 AS HUGEINT)) AS s,
         SUM(CAST(revenue * 100 AS HUGEINT) * CAST(revenue * 100 AS HUGEINT)) AS q
  FROM periods GROUP BY product_id HAVING COUNT(*) >= 2
), shares AS (
  SELECT *,
         SUM(total_quantity) OVER (ORDER BY total_quantity DESC) AS cq,
         SUM(total_quantity) OVER () AS tq,
         SUM(total_revenue) OVER (ORDER BY total_revenue DESC) AS cr,
         SUM(total_revenue) OVER () AS tr
  FROM stats
)
SELECT product_id,
       CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(discount AS DECIMAL(20,2)) AS discount,
       variation_coefficient,
       CASE WHEN tq <= 0 THEN 'C' WHEN cq * 5 <= tq * 4 THEN 'A' WHEN cq * 20 <= tq * 19 THEN 'B' ELSE 'C' END AS abc_quantity,
       CASE WHEN tr <= 0 THEN 'C' WHEN cr * 5 <= tr * 4 THEN 'A' WHEN cr * 20 <= tr * 19 THEN 'B' ELSE 'C' END AS abc_total_price,
       CASE WHEN s <= 0 THEN 'Z'
            WHEN 100 * n * (n * q - s * s) <= (n - 1) * s * s THEN 'X'
            WHEN 16 * n * (n * q - s * s) <= (n - 1) * s * s THEN 'Y'
            ELSE 'Z' END AS xyz_category,
       CAST(active_months AS BIGINT) AS active_months
FROM shares
