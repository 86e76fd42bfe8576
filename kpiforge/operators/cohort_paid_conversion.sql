WITH charge AS (SELECT user_id, min(payment_date) AS paid FROM user_payments WHERE is_trial = 0 GROUP BY 1),
converted AS (
  SELECT DISTINCT user_id FROM charge c JOIN user_payments t USING (user_id)
  WHERE t.is_trial = 1 AND t.payment_date < c.paid AND t.payment_date >= c.paid - INTERVAL 960 HOUR
)
SELECT date_trunc('month', created_at)::DATE AS cohort, count(*) AS size, count(DISTINCT c.user_id) AS converted,
       count(DISTINCT c.user_id)::DOUBLE / count(*) AS share
FROM users u LEFT JOIN converted c USING (user_id) WHERE created_at IS NOT NULL GROUP BY 1
