"""Build parameters shared by every model.

Two readings of the engagement rules are supported.  ``documented`` follows
the stated meaning of each table (one row per key, counts of true flags,
bookings matched to their own events).  ``as_written`` applies the rules
literally: doctor bookings pair with every creation event of their
calendar-day, patient months split by rebooking flag, and flag counts
include false values.  Both share all other code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from enum import Enum


class Semantics(str, Enum):
    DOCUMENTED = "documented"
    AS_WRITTEN = "as_written"


# Far-future removal date that stands for "calendar still open".
OPEN_END = dt.datetime(9999, 12, 31)

# Text written in place of NULL inside surrogate keys.
NULL_TOKEN = "_null_"


@dataclass(frozen=True)
class BuildParams:
    """Parameters of one warehouse build.

    start/end bound the date spine (end excluded); as_of cuts months after
    the run date from the calendar-day grid.  same_day_only keeps only
    creation events made on the visit day, as the KPIs are defined.
    """

    start: dt.date = dt.date(2025, 1, 1)
    end: dt.date = dt.date(2026, 1, 1)
    as_of: dt.date = dt.date(2025, 12, 31)
    semantics: Semantics = Semantics.DOCUMENTED
    same_day_only: bool = True
    open_end: dt.datetime = OPEN_END
    null_token: str = NULL_TOKEN
    doctor_min_bookings: int = 5
    doctor_min_mobile: int = 1
    patient_min_bookings: int = 2
    patient_min_mobile: int = 1
    rebooking_within_days: int = 30

    @property
    def as_written(self) -> bool:
        return Semantics(self.semantics) is Semantics.AS_WRITTEN

    def with_(self, **changes) -> "BuildParams":
        return replace(self, **changes)


DOCUMENTED = BuildParams()
AS_WRITTEN = BuildParams(semantics=Semantics.AS_WRITTEN)
