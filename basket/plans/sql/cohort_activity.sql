-- Every line of the period with its client's first purchase date in the period.
WITH p AS (
  SELECT client_id, CAST(purchase_datetime AS DATE) AS purchase_date
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (
  SELECT client_id, MIN(purchase_date) AS purchase_min_date FROM p GROUP BY client_id
)
SELECT p.client_id, f.purchase_min_date, p.purchase_date FROM p JOIN f USING (client_id)
