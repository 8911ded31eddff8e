"""Wall-clock time literals.

Feed and table times are naive local wall-clock values (``timestamp_ntz``). A Python
``datetime`` given to ``F.lit`` becomes a zoned timestamp, read through the machine's
and the session's time zones; ``ntz`` keeps the literal zone-free, so comparisons and
interval arithmetic do not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime (or midnight of a date)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
