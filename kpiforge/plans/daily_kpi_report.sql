-- The twelve KPI rows of the report, each as its own query computes it.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT DATE '2024-10-18' AS as_of, 1 AS position, metric, 'count' AS unit, current, previous, mom_index, trend
FROM (
  WITH pay AS (
    SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
    FROM user_payments),
  v AS (
    SELECT 'trial_count' AS metric,
           CAST(count(*) FILTER (WHERE is_trial = 1 AND day = DATE '2024-10-17') AS DOUBLE) AS current,
           CAST(count(*) FILTER (WHERE is_trial = 1 AND day = DATE '2024-09-17') AS DOUBLE) AS previous
    FROM pay),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 2 AS position, metric, 'count' AS unit, current, previous, mom_index, trend
FROM (
  WITH pay AS (
    SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
    FROM user_payments),
  v AS (
    SELECT 'payment_count' AS metric,
           CAST(count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-10-17') AS DOUBLE) AS current,
           CAST(count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-09-17') AS DOUBLE) AS previous
    FROM pay),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 3 AS position, metric, 'fraction' AS unit, current, previous, mom_index, trend
FROM (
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
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 4 AS position, metric, 'rub' AS unit, current, previous, mom_index, trend
FROM (
  WITH pay AS (
    SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
    FROM user_payments),
  v AS (
    SELECT 'gross_cash_in' AS metric,
           CAST(299 * count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-10-17') AS DOUBLE) AS current,
           CAST(299 * count(*) FILTER (WHERE is_trial = 0 AND day = DATE '2024-09-17') AS DOUBLE) AS previous
    FROM pay),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 5 AS position, metric, 'rub' AS unit, current, previous, mom_index, trend
FROM (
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
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 6 AS position, metric, 'rub' AS unit, current, previous, mom_index, trend
FROM (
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
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 7 AS position, metric, 'rub' AS unit, current, previous, mom_index, trend
FROM (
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
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 8 AS position, metric, 'minutes' AS unit, current, previous, mom_index, trend
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
  v AS (
    SELECT 'avg_session_minutes' AS metric,
           round_even((avg(minutes) FILTER (WHERE day = DATE '2024-10-17')) * 100, 0) / 100 AS current,
           round_even((avg(minutes) FILTER (WHERE day = DATE '2024-09-17')) * 100, 0) / 100 AS previous
    FROM plays),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 9 AS position, metric, 'fraction' AS unit, current, previous, mom_index, trend
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
  cat AS (SELECT DISTINCT title_id, duration FROM titles),
  r AS (SELECT p.day, p.minutes / CASE WHEN c.duration = 0 THEN NULL ELSE c.duration END AS ratio
        FROM plays p JOIN cat c ON p.title_id = c.title_id),
  v AS (
    SELECT 'completion_rate' AS metric,
           round_even((avg(ratio) FILTER (WHERE day = DATE '2024-10-17')) * 100, 0) / 100 AS current,
           round_even((avg(ratio) FILTER (WHERE day = DATE '2024-09-17')) * 100, 0) / 100 AS previous
    FROM r),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 10 AS position, metric, 'count' AS unit, current, previous, mom_index, trend
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
  v AS (
    SELECT 'unique_viewers' AS metric,
           CAST(count(DISTINCT user_id) FILTER (WHERE day = DATE '2024-10-17') AS DOUBLE) AS current,
           CAST(count(DISTINCT user_id) FILTER (WHERE day = DATE '2024-09-17') AS DOUBLE) AS previous
    FROM plays),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 11 AS position, metric, 'plays per viewer' AS unit, current, previous, mom_index, trend
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
  c AS (
    SELECT count(*) FILTER (WHERE day = DATE '2024-10-17') AS p0, count(DISTINCT user_id) FILTER (WHERE day = DATE '2024-10-17') AS u0,
           count(*) FILTER (WHERE day = DATE '2024-09-17') AS p1, count(DISTINCT user_id) FILTER (WHERE day = DATE '2024-09-17') AS u1
    FROM plays),
  v AS (
    SELECT 'views_per_user' AS metric,
           CASE WHEN u0 > 0 THEN round_even((CAST(p0 AS DOUBLE) / u0) * 100, 0) / 100 END AS current,
           CASE WHEN u1 > 0 THEN round_even((CAST(p1 AS DOUBLE) / u1) * 100, 0) / 100 END AS previous
    FROM c),
  m AS (
    SELECT metric, current, previous,
           CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL
                ELSE round_even((100 * current / previous) * 100, 0) / 100 END AS mom_index
    FROM v)
  SELECT metric, current, previous, mom_index,
         CASE WHEN mom_index IS NULL THEN 'n/a' WHEN mom_index > 100 THEN 'up' ELSE 'down' END AS trend
  FROM m
)
UNION ALL
SELECT DATE '2024-10-18' AS as_of, 12 AS position, metric, 'percent' AS unit, current, previous, mom_index, trend
FROM (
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
)
