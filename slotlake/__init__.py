"""slotlake: appointment-booking analytics as Spark DataFrame jobs.

Raw booking, calendar and event exports become staging views, dimensions,
a dense calendar-day fact, monthly doctor and patient engagement facts and
KPI marts.  Event feeds load incrementally (batch or Structured Streaming),
and declared data tests and source monitors run as ordinary Spark queries.
"""

from slotlake.config import BuildParams, Semantics

__all__ = ["BuildParams", "Semantics"]
