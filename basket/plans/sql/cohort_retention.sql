-- Share of each cohort buying in each month since acquisition.
WITH p AS (
  SELECT DISTINCT client_id, CAST(date_trunc('month', CAST(purchase_datetime AS DATE)) AS DATE) AS month
  FROM purchase_history
  WHERE CAST(purchase_datetime AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
), f AS (SELECT client_id, MIN(month) AS cohort FROM p GROUP BY client_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort,
       CAST((year(p.month) * 12 + month(p.month)) - (year(f.cohort) * 12 + month(f.cohort)) AS INTEGER) AS months_since,
       COUNT(*) AS active_clients, s.cohort_size,
       COUNT(*) / s.cohort_size AS retention
FROM p JOIN f USING (client_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, 2, s.cohort_size
