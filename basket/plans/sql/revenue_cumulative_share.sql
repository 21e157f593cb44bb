-- Tie-inclusive running revenue from the top product down, and its share.
WITH periods AS (
  SELECT product_id, date_trunc('month', CAST(purchase_datetime AS DATE)) AS period, SUM(total_price) AS revenue
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2
), stats AS (
  SELECT product_id, SUM(revenue) AS total_revenue FROM periods GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT product_id, CAST(total_revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(SUM(total_revenue) OVER (ORDER BY total_revenue DESC) AS DECIMAL(38,2)) AS cumulative_revenue,
       CASE WHEN SUM(total_revenue) OVER () = 0 THEN NULL
            ELSE CAST(SUM(total_revenue) OVER (ORDER BY total_revenue DESC) AS DOUBLE)
                 / CAST(SUM(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM stats
