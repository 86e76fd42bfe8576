-- Contracts with a usable fee.
-- Run date 2024-10-18: D0 = 2024-10-17, D1 = 2024-09-17, D2 = 2024-08-17.
SELECT partner_commission_id, partner_id, commission FROM partner_commission
WHERE commission IS NOT NULL AND commission >= 0
