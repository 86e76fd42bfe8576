"""kpiforge: daily KPI reporting for a subscription video service, on Spark.

The package turns five source tables (users, user_payments, partner_commission,
user_activity, titles) into month-over-month KPIs, cohort retention and lifetime
revenue, trailing-month chart series, data-quality reports and streaming
running aggregates. Every operator is a lazy DataFrame -> DataFrame function, so
Catalyst plans, prunes and pushes filters down to the scans.
"""

from kpiforge.config import DEFAULT_AS_OF, PRICE

__all__ = ["DEFAULT_AS_OF", "PRICE"]
