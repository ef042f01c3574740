"""Column-level helpers built from native Spark expressions (no Python UDFs)."""

from slotlake.functions.dates import (
    date_spine, day_of_week, days_between, month_gap, month_start, week_start)
from slotlake.functions.keys import surrogate_key
from slotlake.functions.numeric import percent

__all__ = ["date_spine", "day_of_week", "days_between", "month_gap", "month_start",
           "week_start", "surrogate_key", "percent"]
