-- Revenue of 2023 and 2024 per product, and what its change is due to (amounts in cents until the end).
WITH sums AS (
  SELECT product_id, y,
         SUM(quantity)::HUGEINT AS u,
         SUM((price_per_item * 100)::HUGEINT * quantity)::HUGEINT AS g,
         SUM((total_price * 100)::HUGEINT)::HUGEINT AS r
  FROM (SELECT *, year(purchase_datetime) AS y FROM purchase_history)
  WHERE y IN (2023, 2024) GROUP BY ALL
), both_years AS (
  SELECT product_id, COALESCE(b.u, 0) AS u0, COALESCE(b.g, 0) AS g0, COALESCE(b.r, 0) AS r0,
         COALESCE(a.u, 0) AS u1, COALESCE(a.g, 0) AS g1, COALESCE(a.r, 0) AS r1
  FROM (SELECT * FROM sums WHERE y = 2023) b FULL JOIN (SELECT * FROM sums WHERE y = 2024) a USING (product_id)
), parts AS (
  SELECT *, u0 > 0 AND u1 > 0 AS kept, (u1 - u0) * r0 AS v, g1 * u0 - u1 * g0 AS p FROM both_years
), effects AS (
  SELECT *, CASE WHEN kept THEN sign(v) * ((2 * abs(v) + u0) // (2 * u0)) ELSE 0 END AS volume,
            CASE WHEN kept THEN sign(p) * ((2 * abs(p) + u0) // (2 * u0)) ELSE 0 END AS price
  FROM parts
)
SELECT product_id,
       (r0::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS revenue_before,
       (r1::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS revenue_after,
       (volume::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS volume_effect,
       (price::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS price_effect,
       ((CASE WHEN kept THEN r1 - r0 - volume - price ELSE 0 END)::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS discount_effect,
       ((CASE WHEN kept THEN 0 ELSE r1 - r0 END)::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS assortment_effect
FROM effects
