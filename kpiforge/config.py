"""Constants of the report and the defaults of its parameters."""

from datetime import date, datetime

# Price of one paid monthly charge in roubles; the report has no amount column.
PRICE = 299

# Lifetime revenue sums six month positions after a cohort's own position and
# averages the 11 oldest cohorts now and the 10 oldest for the month before.
LTR_HORIZON = 6
LTR_COHORTS_CURRENT = 11
LTR_COHORTS_PREVIOUS = 10

# Run date used when a job is called without one.
DEFAULT_AS_OF = date(2024, 10, 18)

# Fixed cut-off of the play loads (plays strictly after it are read).
DEFAULT_SINCE = datetime(2024, 9, 16, 0, 0, 0)

# Trials from this day on are compared by how much their users watched; plays are known from then on.
DEFAULT_TRIALS_SINCE = date(2024, 1, 1)

# Cut between the stored payments and a re-delivered batch in the upsert job.
DEFAULT_UPSERT_CUT = datetime(2024, 12, 1, 0, 0, 0)

# Run dates rebuilt by the backfill job when no range is given.
DEFAULT_BACKFILL_START = date(2024, 10, 1)
DEFAULT_BACKFILL_END = date(2024, 10, 31)

# Names of the five source tables.
SOURCE_TABLES = ("users", "user_payments", "partner_commission", "user_activity", "titles")
