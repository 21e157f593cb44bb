-- Clients, spend and purchase days per RFM cell.
WITH m AS (
  SELECT client_id,
         DATE '2025-01-01' - MAX(CAST(purchase_datetime AS DATE)) AS recency_days,
         COUNT(DISTINCT CAST(purchase_datetime AS DATE)) AS frequency,
         SUM(total_price) AS monetary
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY client_id
), s AS (
  SELECT *, NTILE(3) OVER (ORDER BY recency_days ASC, client_id ASC) AS r,
            NTILE(3) OVER (ORDER BY frequency DESC, client_id ASC) AS f,
            NTILE(3) OVER (ORDER BY monetary DESC, client_id ASC) AS m
  FROM m
)
SELECT CAST(r AS INTEGER) AS r, CAST(f AS INTEGER) AS f, CAST(m AS INTEGER) AS m,
       COUNT(*) AS clients, CAST(SUM(monetary) AS DECIMAL(38,2)) AS monetary,
       CAST(SUM(frequency) AS BIGINT) AS frequency
FROM s GROUP BY 1, 2, 3
