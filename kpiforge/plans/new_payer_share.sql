-- Percent of D0's (D1's) registered payers whose first payment day it is.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH j AS (
  SELECT p.user_id, CAST(p.payment_date AS DATE) AS day
  FROM user_payments p WHERE p.user_id IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)),
f AS (SELECT user_id, min(day) AS fd FROM j GROUP BY user_id),
c AS (
  SELECT (SELECT count(DISTINCT user_id) FROM j WHERE day = DATE '2024-10-17') AS a0,
         (SELECT count(*) FROM f WHERE fd = DATE '2024-10-17') AS n0,
         (SELECT count(DISTINCT user_id) FROM j WHERE day = DATE '2024-09-17') AS a1,
         (SELECT count(*) FROM f WHERE fd = DATE '2024-09-17') AS n1),
v AS (
  SELECT 'new_payer_share' AS metric,
         CASE WHEN a0 > 0 THEN round_even((100 * CAST(n0 AS DOUBLE) / a0) * 100, 0) / 100 END AS current,
         CASE WHEN a1 > 0 THEN round_even((100 * CAST(n1 AS DOUBLE) / a1) * 100, 0) / 100 END AS previous
  FROM c),
m AS (
  SELECT metric, current, previous,
         CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
              ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
  FROM v)
SELECT metric, current, previous, mom_index,
       CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
FROM m
