"""Default arguments for the functions that take a data directory.

Jobs never read the system clock, so reruns are deterministic. Scheduled runs pass their own timestamps.
"""

from datetime import datetime

RUN_TIME = datetime(2024, 5, 1, 2, 0)
DAYS_TO_KEEP = 90

# Models train only on snapshots before these cutoffs; later snapshots are held out for evaluation.
ROLE_LEARNING_CUTOFF = datetime(2024, 3, 1)
REMOVAL_LEARNING_CUTOFF = datetime(2024, 3, 15)
