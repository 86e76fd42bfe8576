WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', payment_date)::DATE AS month
  FROM user_payments WHERE is_trial = 0 AND user_id IS NOT NULL AND payment_date < DATE '2024-10-01'
), firsts AS (SELECT user_id, min(month) AS first FROM m GROUP BY 1),
calendar AS (
  SELECT unnest(generate_series((SELECT min(month) FROM m), DATE '2024-09-01', INTERVAL 1 MONTH))::DATE AS month
), now AS (
  SELECT m.month, count(*) AS active, count(*) FILTER (m.month = f.first) AS new, count(p.user_id) AS kept
  FROM m JOIN firsts f USING (user_id)
  LEFT JOIN m p ON p.user_id = m.user_id AND p.month = m.month - INTERVAL 1 MONTH GROUP BY 1
), gone AS (
  SELECT (m.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS lost FROM m
  WHERE NOT EXISTS (SELECT 1 FROM m n WHERE n.user_id = m.user_id AND n.month = m.month + INTERVAL 1 MONTH) GROUP BY 1
), filled AS (
  SELECT c.month, coalesce(active, 0) AS active, coalesce(new, 0) AS new, coalesce(kept, 0) AS kept, coalesce(lost, 0) AS lost
  FROM calendar c LEFT JOIN now USING (month) LEFT JOIN gone USING (month)
)
SELECT month, active, new, kept, active - new - kept AS returned, lost,
       lost::DOUBLE / nullif(lag(active) OVER (ORDER BY month), 0) AS churn
FROM filled
