"""Parameters for the predefined queries."""

from datetime import UTC, date, datetime

# Compute ages as of the last day in the dataset so that results do not depend on the run date.
AS_OF = date(2019, 2, 28)

# User IDs for the single-pair report.
PAIR_OF_INTEREST = (0, 26)

# Models train on data before these cutoffs, and on users whose ID is not a multiple of HOLD_OUT_EVERY.
REVIEW_CUTOFF = datetime(2018, 9, 1, tzinfo=UTC)
FRIENDING_CUTOFF = datetime(2019, 2, 1, tzinfo=UTC)
HOLD_OUT_EVERY = 5
