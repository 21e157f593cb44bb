-- Purchase lines whose calendar date lies in 2023-01-01 .. 2024-12-31.
SELECT id, client_id, gender, product_id, quantity, price_per_item, discount_per_item,
       total_price, purchase_datetime, created_at
FROM purchase_history
WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
