"""Published changes lead from an empty table to the mart of any night."""

from __future__ import annotations

import datetime as dt

from slotlake.config import DOCUMENTED
from slotlake.operators.events import stacked_feeds
from slotlake.plans import jobs
from slotlake.plans.mart_changes import publish_missing_nights, published_changes
from tests.builders import T
from tests.conftest import data_dir

FIGURES = ["is_engaged_month", "first_engaged_month", "is_first_engaged_month", "nb_of_bookings", "nb_of_unique_patient_visits"]


def _applied(changes, until):
    """The table that a reader of the changes has after a night."""
    table = {}
    for row in sorted(changes, key=lambda r: r.run_at):
        if row.run_at <= until:
            key = row.year_month, row.doctor_id
            assert (row.change == "added") == (key not in table)
            if row.change == "removed":
                del table[key]
            else:
                assert table.get(key) != tuple(row[f] for f in FIGURES)
                table[key] = tuple(row[f] for f in FIGURES)
    return table


def test_figures_of_many_nights_are_dealt_out_in_smaller_parts(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    jobs.dim_clinics(spark, data_dir("sf0.001"))
    usual = spark.conf.get(size)
    jobs.kpi_changes_after_month_close(spark, data_dir("sf0.001"))
    assert int(spark.conf.get(size).rstrip("m")) * 4 <= int(usual.rstrip("m"))
    jobs.dim_clinics(spark, data_dir("sf0.001"))
    assert spark.conf.get(size) == usual
