-- Pairs of products that at least 1 % of all clients bought both of.
WITH bought AS (
  SELECT DISTINCT client_id, product_id FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), everyone AS (
  SELECT COUNT(DISTINCT client_id) AS n FROM bought
), products AS (
  SELECT product_id, COUNT(*) AS clients FROM bought GROUP BY 1
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS clients
  FROM bought a JOIN bought b ON a.client_id = b.client_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.product_id, other_product_id, p.clients,
       CAST(p.clients AS DOUBLE) / a.clients AS confidence,
       CAST(p.clients AS DOUBLE) * n / (a.clients * b.clients) AS lift
FROM pairs p JOIN products a ON a.product_id = p.product_id JOIN products b ON b.product_id = other_product_id, everyone
WHERE p.clients * 100 >= n
