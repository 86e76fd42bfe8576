-- Per day over all plays: plays, viewers, closed plays, minutes.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH a AS (
  SELECT user_id, CAST(play_start AS DATE) AS day,
         CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
  FROM user_activity)
SELECT day, count(*) AS plays, count(DISTINCT user_id) AS viewers, count(minutes) AS closed_plays,
       sum(minutes) AS total_minutes, avg(minutes) AS avg_minutes
FROM a GROUP BY day
