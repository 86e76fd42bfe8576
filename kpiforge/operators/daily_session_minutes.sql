-- Mean minutes per day of the trailing month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH plays AS (
  SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
         CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
  FROM user_activity
  WHERE play_start > TIMESTAMP '2024-09-16 00:00:00')
SELECT day, avg(minutes) AS avg_session_time FROM plays WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' GROUP BY day
