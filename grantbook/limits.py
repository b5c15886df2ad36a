"""Size thresholds at which a job switches to its plan for large data. They affect performance, never results.

Each is a Spark setting, so it can be changed with ``--conf`` or ``spark.conf.set``. Broadcast size
is limited by Spark's own ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    setting: str
    default: int

    def for_session_of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum number of snapshot ids pushed down to the Parquet reader as a list.
MAX_LISTED_SNAPSHOTS = Limit("spark.grantbook.maxListedSnapshots", 1_000)
# Maximum rows per window partition that a single task sorts to assign row numbers.
MAX_WINDOW_ROWS = Limit("spark.grantbook.maxWindowRows", 100_000)
# Target rows per task when a task must hold all of its rows to group or sort them.
ROWS_PER_TASK = Limit("spark.grantbook.rowsPerTask", 500_000)
# Maximum rows per join key before a many-to-many join salts that key.
MAX_UNSALTED_ROWS = Limit("spark.grantbook.maxUnsaltedRows", 128)
