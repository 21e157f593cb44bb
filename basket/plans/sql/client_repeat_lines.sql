-- Clients with groups of two or more identical lines (NULLs equal), extra rows and their load dates.
WITH g AS (
  SELECT client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price, purchase_datetime,
         COUNT(*) AS n
  FROM purchase_history
  GROUP BY ALL
  HAVING COUNT(*) >= 2
), r AS (
  SELECT p.client_id, CAST(p.created_at AS DATE) AS load_date
  FROM purchase_history p JOIN g
    ON p.client_id = g.client_id AND p.gender IS NOT DISTINCT FROM g.gender AND p.product_id = g.product_id
   AND p.quantity = g.quantity AND p.price_per_item = g.price_per_item
   AND p.discount_per_item IS NOT DISTINCT FROM g.discount_per_item AND p.total_price = g.total_price
   AND p.purchase_datetime = g.purchase_datetime
)
SELECT g.client_id, COUNT(*) AS groups, CAST(SUM(n - 1) AS BIGINT) AS extra_lines,
       (SELECT COUNT(DISTINCT load_date) FROM r WHERE r.client_id = g.client_id) AS loads
FROM g GROUP BY g.client_id
