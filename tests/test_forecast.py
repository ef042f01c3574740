"""The forecast ranks doctors well and knows nothing of what comes later."""

from __future__ import annotations

from slotlake.config import DOCUMENTED
from slotlake.operators.forecast import SIGNALS, engagement_probability
from slotlake.plans import jobs
from slotlake.sources.raw import load_raw
from slotlake.sources.schemas import BOOKING_FEEDS, EVENT_FEEDS, RAW_TABLES
from tests.builders import D
from tests.conftest import data_dir, rows_of


def test_later_rows_change_nothing(spark, scratch):
    source = data_dir("sf0.01")
    raw = load_raw(spark, source)
    for table in RAW_TABLES:
        rows = raw.get(table)
        if table in EVENT_FEEDS:
            rows = rows.where("ingested_at < timestamp_ntz'2025-12-01'")
        elif table in BOOKING_FEEDS:
            rows = rows.where("booking_date_time < timestamp_ntz'2025-12-01'")
        rows.write.parquet(f"{scratch}/{table}.parquet")
    assert rows_of(jobs.forecast_doctor_engagement(spark, scratch)) == rows_of(jobs.forecast_doctor_engagement(spark, source))


def test_nothing_or_one_outcome_to_learn_from(spark):
    schema = ", ".join(["doctor_id bigint", "year_month date", *[f"{s} double" for s in SIGNALS], "is_engaged double"])
    coming, past = (1, D(2025, 12, 1), 1.0, 1.0, 1.0, 1.0, 4.0, 0.0), (1, D(2025, 11, 1), 1.0, 1.0, 1.0, 1.0, 4.0, 0.0)

    def probabilities(*rows):
        return rows_of(engagement_probability(spark.createDataFrame(list(rows), schema), D(2025, 12, 1)))

    assert probabilities() == []
    assert probabilities(coming) == [(1, 0.5)]
    assert probabilities(coming, past) == [(1, 0.0)]
