WITH plays AS (SELECT play_start, play_end FROM user_activity WHERE play_end > play_start),
change AS (
  SELECT play_start AS t, 1 AS d FROM plays UNION ALL SELECT play_end, -1 FROM plays
  UNION ALL SELECT DISTINCT date_trunc('day', play_start), 0 FROM plays
), net AS (SELECT t, sum(d) AS d FROM change GROUP BY 1),
running AS (SELECT t, sum(d) OVER (ORDER BY t) AS n FROM net)
SELECT t::DATE AS day, n::BIGINT AS peak_plays, t AS peak_at FROM running
WHERE t::DATE IN (SELECT play_start::DATE FROM plays)
QUALIFY row_number() OVER (PARTITION BY t::DATE ORDER BY n DESC, t) = 1
