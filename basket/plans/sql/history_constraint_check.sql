-- Legacy rows breaking a rule of the fact table, with the rules in order.
WITH c AS (
  SELECT id, list_filter([
    CASE WHEN client_id IS NULL OR product_id IS NULL OR quantity IS NULL OR price_per_item IS NULL
              OR total_price IS NULL OR purchase_datetime IS NULL THEN 'null_required' END,
    CASE WHEN length(rtrim(gender, ' ')) > 1 THEN 'bad_gender' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN price_per_item < 0 THEN 'negative_price' END,
    CASE WHEN discount_per_item < 0 THEN 'negative_discount' END,
    CASE WHEN total_price < 0 THEN 'negative_total' END,
    CASE WHEN discount_per_item > price_per_item THEN 'discount_above_price' END,
    CASE WHEN total_price <> (price_per_item - discount_per_item) * quantity THEN 'total_mismatch' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM purchase_history
)
SELECT id, violations FROM c WHERE len(violations) > 0
