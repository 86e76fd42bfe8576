-- CAC, LTV and LTR now and a month earlier.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH c AS (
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
), l AS (
  WITH u AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort
    FROM users WHERE created_at IS NOT NULL AND user_id IS NOT NULL),
  sizes AS (SELECT cohort, count(*) AS size FROM u GROUP BY cohort),
  cr AS (SELECT cohort, size, row_number() OVER (ORDER BY cohort) - 1 AS i FROM sizes),
  j AS (
    SELECT DISTINCT u.cohort, p.user_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS m
    FROM user_payments p JOIN u ON p.user_id = u.user_id),
  act AS (SELECT cohort, m, count(DISTINCT user_id) AS n FROM j GROUP BY cohort, m),
  months AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS jr FROM (SELECT DISTINCT m FROM act)),
  life AS (
    SELECT cr.cohort, cr.i,
           coalesce(sum(CAST(act.n AS DOUBLE) / cr.size) FILTER (WHERE months.jr BETWEEN cr.i + 1 AND cr.i + 6), 0)
             AS paid_months
    FROM cr LEFT JOIN act ON act.cohort = cr.cohort LEFT JOIN months ON months.m = act.m
    GROUP BY cr.cohort, cr.i),
  ltr AS (
    SELECT CASE WHEN count(*) >= 11 THEN round_even((299 * avg(paid_months) FILTER (WHERE i < 11)) * 100, 0) / 100 END AS current,
           CASE WHEN count(*) >= 10 THEN round_even((299 * avg(paid_months) FILTER (WHERE i < 10)) * 100, 0) / 100 END AS previous
    FROM life),
  v AS (SELECT 'predicted_ltr' AS metric, current, previous FROM ltr),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
), v AS (
  WITH u AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort
    FROM users WHERE created_at IS NOT NULL AND user_id IS NOT NULL),
  sizes AS (SELECT cohort, count(*) AS size FROM u GROUP BY cohort),
  cr AS (SELECT cohort, size, row_number() OVER (ORDER BY cohort) - 1 AS i FROM sizes),
  j AS (
    SELECT DISTINCT u.cohort, p.user_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS m
    FROM user_payments p JOIN u ON p.user_id = u.user_id),
  act AS (SELECT cohort, m, count(DISTINCT user_id) AS n FROM j GROUP BY cohort, m),
  months AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS jr FROM (SELECT DISTINCT m FROM act)),
  life AS (
    SELECT cr.cohort, cr.i,
           coalesce(sum(CAST(act.n AS DOUBLE) / cr.size) FILTER (WHERE months.jr BETWEEN cr.i + 1 AND cr.i + 6), 0)
             AS paid_months
    FROM cr LEFT JOIN act ON act.cohort = cr.cohort LEFT JOIN months ON months.m = act.m
    GROUP BY cr.cohort, cr.i),
  ltr AS (
    SELECT CASE WHEN count(*) >= 11 THEN round_even((299 * avg(paid_months) FILTER (WHERE i < 11)) * 100, 0) / 100 END AS current,
           CASE WHEN count(*) >= 10 THEN round_even((299 * avg(paid_months) FILTER (WHERE i < 10)) * 100, 0) / 100 END AS previous
    FROM life),
  cac_rows AS (
    SELECT CAST(p.payment_date AS DATE) AS day, c.commission
    FROM user_payments p JOIN partner_commission c ON p.partner_id = c.partner_id
    WHERE p.is_trial = 1),
  cac AS (
    SELECT round_even((avg(commission) FILTER (WHERE day = DATE '2024-10-17')) * 100, 0) / 100 AS current,
           round_even((avg(commission) FILTER (WHERE day = DATE '2024-09-17')) * 100, 0) / 100 AS previous
    FROM cac_rows),
  v AS (SELECT 'predicted_ltv' AS metric, ltr.current - cac.current AS current, ltr.previous - cac.previous AS previous
        FROM ltr, cac),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
SELECT 'current' AS period, c.current AS cac, v.current AS ltv, l.current AS ltr FROM c, l, v
UNION ALL
SELECT 'previous', c.previous, v.previous, l.previous FROM c, l, v
