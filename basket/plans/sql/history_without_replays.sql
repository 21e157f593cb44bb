-- Legacy rows from the earliest load of each group of identical lines (missing load time = earliest).
WITH k AS (
  SELECT *, COALESCE(CAST(created_at AS DATE), DATE '0001-01-01') AS load
  FROM purchase_history
), f AS (
  SELECT *, MIN(load) OVER (PARTITION BY client_id, gender, product_id, quantity, price_per_item,
                                         discount_per_item, total_price, purchase_datetime) AS first_load
  FROM k
)
SELECT id, client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price,
       purchase_datetime, created_at
FROM f WHERE load = first_load
