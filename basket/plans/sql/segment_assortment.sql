-- Purchases per RFM cell of the client and ABC/XYZ class of the product.
WITH lines AS (
  SELECT *, CAST(purchase_datetime AS DATE) AS day FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), measures AS (
  SELECT client_id, MAX(day) AS last_day, COUNT(DISTINCT day) AS days, SUM(total_price) AS spent FROM lines GROUP BY 1
), cells AS (
  SELECT client_id, CAST(NTILE(3) OVER (ORDER BY last_day DESC, client_id) AS INTEGER) AS r,
         CAST(NTILE(3) OVER (ORDER BY days DESC, client_id) AS INTEGER) AS f,
         CAST(NTILE(3) OVER (ORDER BY spent DESC, client_id) AS INTEGER) AS m
  FROM measures
), months AS (
  SELECT product_id, CAST(SUM(total_price) * 100 AS HUGEINT) AS cents FROM lines GROUP BY product_id, date_trunc('month', day)
), moments AS (
  SELECT product_id, COUNT(*)::HUGEINT AS n, SUM(cents) AS s, SUM(cents * cents) AS q FROM months GROUP BY 1 HAVING COUNT(*) >= 2
), shares AS (
  SELECT *, SUM(s) OVER (ORDER BY s DESC) AS running, SUM(s) OVER () AS total FROM moments
), classes AS (
  SELECT product_id,
         CASE WHEN total <= 0 THEN 'C' WHEN running * 5 <= total * 4 THEN 'A' WHEN running * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc,
         CASE WHEN s <= 0 THEN 'Z' WHEN 100 * n * (n * q - s * s) <= (n - 1) * s * s THEN 'X'
              WHEN 16 * n * (n * q - s * s) <= (n - 1) * s * s THEN 'Y' ELSE 'Z' END AS xyz
  FROM shares
)
SELECT r, f, m, COALESCE(abc, 'none') AS abc_total_price, COALESCE(xyz, 'none') AS xyz_category,
       COUNT(DISTINCT client_id) AS clients, COUNT(DISTINCT product_id) AS products,
       CAST(SUM(quantity) AS BIGINT) AS quantity, CAST(SUM(total_price) AS DECIMAL(38,2)) AS revenue
FROM lines JOIN cells USING (client_id) LEFT JOIN classes USING (product_id)
GROUP BY 1, 2, 3, 4, 5
