-- (trial on D1, paid on D0) pairs per trial on D1, against D2 and D1.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH pay AS (
  SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
  FROM user_payments),
t AS (SELECT user_id, day FROM pay WHERE is_trial = 1),
q AS (SELECT user_id, day FROM pay WHERE is_trial = 0),
c AS (
  SELECT (SELECT count(*) FROM t JOIN q ON t.user_id = q.user_id WHERE t.day = DATE '2024-09-17' AND q.day = DATE '2024-10-17') AS pc,
         (SELECT count(*) FROM t WHERE day = DATE '2024-09-17') AS tc,
         (SELECT count(*) FROM t JOIN q ON t.user_id = q.user_id WHERE t.day = DATE '2024-08-17' AND q.day = DATE '2024-09-17') AS pp,
         (SELECT count(*) FROM t WHERE day = DATE '2024-08-17') AS tp),
v AS (
  SELECT 'trial_conversion' AS metric,
         CASE WHEN tc > 0 THEN round_even((CAST(pc AS DOUBLE) / tc) * 100, 0) / 100 END AS current,
         CASE WHEN tp > 0 THEN round_even((CAST(pp AS DOUBLE) / tp) * 100, 0) / 100 END AS previous
  FROM c),
m AS (
  SELECT metric, current, previous,
         CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
              ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
  FROM v)
SELECT metric, current, previous, mom_index,
       CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
FROM m
