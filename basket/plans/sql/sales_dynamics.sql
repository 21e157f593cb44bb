-- Sales per period at every scale, periods without sales included.
WITH lines AS (
  SELECT *, CAST(purchase_datetime AS DATE) AS day FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), scales AS (
  SELECT unnest(['day', 'week', 'month', 'quarter', 'year']) AS scale
), periods AS (
  SELECT DISTINCT scale, CAST(date_trunc(scale, day) AS DATE) AS period_start
  FROM scales, (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day)
), firsts AS (
  SELECT client_id, MIN(day) AS day FROM lines GROUP BY 1
), news AS (
  SELECT scale, CAST(date_trunc(scale, day) AS DATE) AS period_start, COUNT(*) AS new_clients FROM scales, firsts GROUP BY 1, 2
), sold AS (
  SELECT scale, CAST(date_trunc(scale, day) AS DATE) AS period_start,
         SUM(total_price) AS revenue, SUM(quantity) AS quantity, SUM(COALESCE(discount_per_item, 0) * quantity) AS discount,
         COUNT(DISTINCT (client_id, day)) AS orders, COUNT(DISTINCT client_id) AS clients
  FROM scales, lines GROUP BY 1, 2
), filled AS (
  SELECT scale, period_start,
         CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue, CAST(COALESCE(quantity, 0) AS BIGINT) AS quantity,
         CAST(COALESCE(discount, 0) AS DECIMAL(20,2)) AS discount, COALESCE(orders, 0) AS orders,
         COALESCE(clients, 0) AS clients, COALESCE(new_clients, 0) AS new_clients
  FROM periods LEFT JOIN sold USING (scale, period_start) LEFT JOIN news USING (scale, period_start)
)
SELECT *,
       -- In whole cents, halves away from zero.
       CASE WHEN orders > 0 THEN CAST(sign(revenue) * ((2 * CAST(abs(revenue) * 100 AS HUGEINT) + orders) // (2 * orders)) AS DECIMAL(20,2)) / 100 END::DECIMAL(20,2) AS avg_order,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(LAG(revenue) OVER (PARTITION BY scale ORDER BY period_start) AS DOUBLE), 0) - 1 AS revenue_change
FROM filled
