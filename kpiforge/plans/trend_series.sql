-- The five line-chart series as (series, day, value).
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT 'trials' AS series, day, CAST(trial_count AS DOUBLE) AS value
FROM (
  SELECT CAST(payment_date AS DATE) AS day, count(*) AS trial_count
  FROM user_payments WHERE is_trial = 1 AND CAST(payment_date AS DATE) BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
  GROUP BY 1
)
UNION ALL
SELECT 'cash_in' AS series, day, CAST(cash_in AS DOUBLE) AS value
FROM (
  SELECT CAST(payment_date AS DATE) AS day, 299 * count(*) AS cash_in
  FROM user_payments WHERE is_trial = 0 AND CAST(payment_date AS DATE) BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
  GROUP BY 1
)
UNION ALL
SELECT 'unique_viewers' AS series, day, CAST(unique_viewers AS DOUBLE) AS value
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00')
  SELECT day, count(DISTINCT user_id) AS unique_viewers
  FROM plays WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' AND title_id IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL)
  GROUP BY day
)
UNION ALL
SELECT 'avg_views_per_user' AS series, day, CAST(avg_views_per_user AS DOUBLE) AS value
FROM (
  WITH plays AS (
    SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
           CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
    FROM user_activity
    WHERE play_start > TIMESTAMP '2024-09-16 00:00:00')
  SELECT day, count(*) AS views, count(DISTINCT user_id) AS viewers,
         round_even((CAST(count(*) AS DOUBLE) / count(DISTINCT user_id)) * 100, 0) / 100 AS avg_views_per_user
  FROM plays WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
  GROUP BY day
)
UNION ALL
SELECT 'new_payer_share' AS series, day, CAST(share AS DOUBLE) AS value
FROM (
  WITH pay AS (
    SELECT user_payment_id, user_id, partner_id, CAST(payment_date AS DATE) AS day, is_trial
    FROM user_payments),
  w AS (SELECT * FROM pay WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'),
  d AS (
    SELECT day, count(*) FILTER (WHERE is_trial = 1) AS trial_rows,
           count(DISTINCT user_id) FILTER (WHERE is_trial = 1) AS new_payers,
           count(DISTINCT user_id) AS payers
    FROM w GROUP BY day)
  SELECT day, new_payers, payers,
         CASE WHEN payers > 0 THEN round_even((100 * CAST(new_payers AS DOUBLE) / payers) * 100, 0) / 100 END AS share
  FROM d WHERE trial_rows > 0
)
