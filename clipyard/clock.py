"""The reference timestamp that jobs use as the current time.

Jobs never read the wall clock. They take a single ``as_of`` time, so every row in a run gets the
same timestamp and reruns are reproducible.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

# When the site's tables were extracted; the default ``as_of`` of every job.
SNAPSHOT_TIME = datetime(2019, 10, 1, 12, 0, 0)


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Unlike ``lit(value)``, ignores the session time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
