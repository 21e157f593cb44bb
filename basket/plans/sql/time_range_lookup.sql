-- Purchase lines from 2024-03-01 00:00 (inclusive) to 2024-03-02 00:00 (exclusive).
SELECT id, client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price,
       purchase_datetime, created_at
FROM purchase_history
WHERE purchase_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND purchase_datetime < TIMESTAMP '2024-03-02 00:00:00'
