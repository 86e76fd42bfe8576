-- Mean minutes / duration per day over matched plays.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH plays AS (
  SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
         CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
  FROM user_activity
  WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
cat AS (SELECT DISTINCT title_id, duration FROM titles)
SELECT p.day, avg(p.minutes / CASE WHEN c.duration = 0 THEN NULL ELSE c.duration END) AS avg_completion
FROM plays p JOIN cat c ON p.title_id = c.title_id
WHERE p.day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17'
GROUP BY p.day
