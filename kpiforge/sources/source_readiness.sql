WITH dated AS (
  SELECT 'users' AS table_name, created_at AS t FROM users UNION ALL
  SELECT 'user_payments', payment_date FROM user_payments UNION ALL
  SELECT 'user_activity', play_start FROM user_activity
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (t::DATE = DATE '2024-10-17') AS day_rows,
       max(t) FILTER (t < DATE '2024-10-18') AS last_time, count(*) FILTER (t::DATE = DATE '2024-10-17') > 0 AS ready
FROM dated GROUP BY 1
UNION ALL SELECT 'partner_commission', count(*), NULL, NULL, count(*) > 0 FROM partner_commission
UNION ALL SELECT 'titles', count(*), NULL, NULL, count(*) > 0 FROM titles
