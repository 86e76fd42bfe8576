-- Per title played in the trailing month: plays, viewers, minutes and completion.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH plays AS (
  SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
         CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
  FROM user_activity
  WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
w AS (SELECT * FROM plays WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' AND title_id IS NOT NULL),
cat AS (SELECT DISTINCT title_id, duration FROM titles),
b AS (SELECT title_id, count(*) AS plays, count(DISTINCT user_id) AS viewers, avg(minutes) AS avg_minutes
      FROM w GROUP BY title_id),
c AS (SELECT w.title_id, avg(w.minutes / CASE WHEN cat.duration = 0 THEN NULL ELSE cat.duration END) AS avg_completion
      FROM w JOIN cat ON w.title_id = cat.title_id GROUP BY w.title_id)
SELECT b.title_id, b.plays, b.viewers, b.avg_minutes, c.avg_completion
FROM b LEFT JOIN c ON b.title_id = c.title_id
