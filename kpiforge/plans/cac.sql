-- Mean commission over (trial row, contract) pairs on D0 and D1.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH cac_rows AS (
  SELECT CAST(p.payment_date AS DATE) AS day, c.commission
  FROM user_payments p JOIN partner_commission c ON p.partner_id = c.partner_id
  WHERE p.is_trial = 1),
cac AS (
  SELECT round_even((avg(commission) FILTER (WHERE day = DATE '2024-10-17')) * 100, 0) / 100 AS current,
         round_even((avg(commission) FILTER (WHERE day = DATE '2024-09-17')) * 100, 0) / 100 AS previous
  FROM cac_rows),
v AS (SELECT 'cac' AS metric, current, previous FROM cac),
m AS (
  SELECT metric, current, previous,
         CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
              ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
  FROM v)
SELECT metric, current, previous, mom_index,
       CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
FROM m
