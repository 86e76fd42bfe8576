-- Plays per distinct viewer on D0 and D1.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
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
