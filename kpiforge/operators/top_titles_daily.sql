-- Ten titles with the most distinct viewers per day of the trailing month.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
WITH plays AS (
  SELECT user_id, title_id, CAST(play_start AS DATE) AS day,
         CAST(date_diff('microsecond', play_start, play_end) AS DOUBLE) / 60000000 AS minutes
  FROM user_activity
  WHERE play_start > TIMESTAMP '2024-09-16 00:00:00'),
g AS (SELECT day, title_id, count(DISTINCT user_id) AS viewers, count(*) AS plays
      FROM plays WHERE day BETWEEN DATE '2024-09-17' AND DATE '2024-10-17' AND title_id IS NOT NULL GROUP BY day, title_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY viewers DESC, title_id) AS INTEGER) AS rank FROM g)
SELECT day, rank, title_id, viewers, plays FROM r WHERE rank <= 10
