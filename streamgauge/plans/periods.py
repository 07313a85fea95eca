"""Default dates for jobs that split the archive, which covers 3 to 16 March 2025.

Each default can be overridden through a job parameter.
"""

from datetime import UTC, datetime

# Models are trained on the first week and evaluated on the second. Also used as a replay cutoff.
SECOND_WEEK = datetime(2025, 3, 10, tzinfo=UTC)

# Cutoffs that split a replay into two or three deliveries.
WEEKLY_CUTOFFS = (SECOND_WEEK,)
TRIP_CUTOFFS = (SECOND_WEEK, datetime(2025, 3, 14, tzinfo=UTC))
EXPORT_CUTOFFS = (datetime(2025, 3, 8, tzinfo=UTC), datetime(2025, 3, 13, tzinfo=UTC))

# The morning after the archive ends.
PURGE_TIME = datetime(2025, 3, 17, 6, tzinfo=UTC)
