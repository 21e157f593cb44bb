-- All lines of product 20000001.
SELECT id, client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price,
       purchase_datetime, created_at
FROM purchase_history WHERE product_id = 20000001
