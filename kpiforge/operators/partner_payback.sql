WITH owner AS (
  SELECT user_id, partner_id, payment_date AS start FROM user_payments
  WHERE is_trial = 1 AND partner_id IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY payment_date, partner_id) = 1
), charge AS (
  SELECT o.partner_id, datediff('month', o.start, p.payment_date) AS k
  FROM owner o JOIN user_payments p USING (user_id) WHERE p.is_trial = 0 AND p.payment_date >= o.start
), partner AS (
  SELECT partner_id, count(*) AS users, (SELECT avg(commission) FROM partner_commission c WHERE c.partner_id = o.partner_id) AS cac,
         (SELECT count(*) FROM charge c WHERE c.partner_id = o.partner_id) AS charges
  FROM owner o GROUP BY partner_id
)
SELECT partner_id, users, cac, charges, (299 * charges)::DOUBLE / users AS revenue_per_user,
       (299 * charges)::DOUBLE / users - cac AS net_per_user,
       (SELECT min(k) FROM range(0, 600) r(k) WHERE (299 * (SELECT count(*) FROM charge c
          WHERE c.partner_id = p.partner_id AND c.k <= r.k))::DOUBLE / users >= cac)::INT AS payback_month
FROM partner p
