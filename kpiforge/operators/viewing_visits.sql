WITH plays AS (
  SELECT user_id, title_id, play_start AS b, greatest(play_start, coalesce(play_end, play_start)) AS e
  FROM (SELECT DISTINCT user_id, title_id, play_start, play_end FROM user_activity)
), ends AS (
  SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM plays
), numbered AS (
  SELECT *, sum((latest IS NULL OR b > latest + INTERVAL 30 MINUTE)::INT)
    OVER (PARTITION BY user_id ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS visit FROM ends
)
SELECT user_id, min(b) AS visit_start, max(e) AS visit_end, count(*) AS plays, count(DISTINCT title_id) AS titles,
       sum(greatest(0, date_diff('microsecond', greatest(b, coalesce(latest, b)), e)))::DOUBLE / 60000000 AS watched_minutes
FROM numbered GROUP BY user_id, visit
