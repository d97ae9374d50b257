"""Default dates and timestamps for the built-in queries, all in UTC."""

from datetime import date, datetime

# Timestamp that a run treats as the current time.
RUN_TIME = datetime(2024, 5, 1, 12)

# Run times for replaying history. Each run processes the rows loaded since the previous one.
HISTORY_RUNS = (datetime(2024, 3, 1), datetime(2024, 4, 15), datetime(2024, 5, 2))
AS_OF = datetime(2024, 4, 20)

# Logical date range of a backfill. The first attempt stops before BACKFILL_STOP.
BACKFILL_START = date(2024, 1, 1)
BACKFILL_STOP = date(2024, 4, 30)
BACKFILL_END = date(2024, 5, 1)

# Models train on data before these cutoffs and score the rest.
MARKET_CUTOFF = date(2024, 4, 15)
PAYMENTS_CUTOFF = datetime(2024, 4, 1)

# Earliest date for which a news search is expected.
FIRST_SEARCH_DATE = date(2019, 1, 1)

# Logical date range (end exclusive) and run time of a restatement.
RESTATEMENT_START = date(2024, 4, 8)
RESTATEMENT_END = date(2024, 4, 30)
RESTATEMENT_TIME = datetime(2024, 5, 3)

# Snapshot versions that were closed by this time expire.
RETENTION_CUTOFF = datetime(2024, 4, 15)
