"""Default as-of dates for jobs that read a data directory. Fixed dates make reruns reproducible."""

from datetime import date, datetime

RUN_DATE = date(2025, 9, 3)
GENERATED_AT = datetime(2025, 9, 3, 6)
LAST_COMPLETE_DAY = date(2025, 8, 31)

# The last three complete months, used for model evaluation.
RECENT_MONTHS = (date(2025, 6, 1), date(2025, 7, 1), date(2025, 8, 1))
RECENT_START_DATE = RECENT_MONTHS[0]
# The start of the latest six-month horizon with complete actuals.
LAST_HORIZON_START_DATE = date(2025, 3, 1)
# The earliest run date with enough history to backfill.
FIRST_BACKFILL_DATE = date(2024, 1, 1)
