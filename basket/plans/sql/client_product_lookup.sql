-- Purchases of product 20000001 by the wholesale account.
SELECT id, client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price,
       purchase_datetime, created_at
FROM purchase_history WHERE client_id = 1000000007 AND product_id = 20000001
