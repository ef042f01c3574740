"""Approximate jobs checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest

from slotlake.plans import jobs
from tests.conftest import data_dir
from tests.duck import duck_rows

EXACT_PATIENTS = """
WITH bookings AS (
    SELECT booking_id, patient_id, booked_by, calendar_id, doctor_id, booking_date_time FROM patient_bookings
    UNION ALL
    SELECT booking_id, patient_id, booked_by, calendar_id, doctor_id, booking_date_time FROM external_bookings
),
events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY created_at DESC, ingested_at DESC, feed DESC) AS rn
        FROM (SELECT *, 0 AS feed FROM patient_booking_events UNION ALL SELECT *, 1 AS feed FROM external_booking_events))
    WHERE rn = 1
),
cal AS (SELECT calendar_id, created_at, coalesce(removed_at, TIMESTAMP '9999-12-31') AS removed_at FROM calendars)
SELECT CAST(date_trunc('month', CAST(b.booking_date_time AS DATE)) AS DATE) AS year_month, b.doctor_id,
       count(*) AS nb, count(DISTINCT b.patient_id) AS exact
FROM bookings b
JOIN cal c ON c.calendar_id = b.calendar_id
 AND date_trunc('month', CAST(b.booking_date_time AS DATE)) BETWEEN date_trunc('month', CAST(c.created_at AS DATE))
                                                               AND date_trunc('month', CAST(c.removed_at AS DATE))
JOIN events e ON e.booking_id = b.booking_id AND e.calendar_id = b.calendar_id
 AND CAST(e.created_at AS DATE) = CAST(b.booking_date_time AS DATE)
WHERE e.event_type = 'booking-created' AND lower(e.status) = 'confirmed' AND b.doctor_id IS NOT NULL
  AND CAST(b.booking_date_time AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
"""

LEAD_DAYS = """
WITH bookings AS (
    SELECT booking_id, booking_date_time, 'patient' AS feed FROM patient_bookings
    UNION ALL
    SELECT booking_id, booking_date_time, 'external' AS feed FROM external_bookings
),
events AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY created_at DESC, ingested_at DESC, f DESC) AS rn
        FROM (SELECT *, 0 AS f FROM patient_booking_events UNION ALL SELECT *, 1 AS f FROM external_booking_events))
    WHERE rn = 1 AND event_type = 'booking-created' AND lower(status) = 'confirmed'
)
SELECT CAST(date_trunc('month', CAST(b.booking_date_time AS DATE)) AS DATE) AS year_month, b.feed,
       list(datediff('day', CAST(e.created_at AS DATE), CAST(b.booking_date_time AS DATE))) AS leads
FROM bookings b JOIN events e ON e.booking_id = b.booking_id
WHERE b.booking_date_time IS NOT NULL
GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_patients_within_error_bounds(spark, folder):
    source = data_dir(folder)
    got = {(r.year_month, r.doctor_id): (r.nb_of_bookings, r.approx_unique_patients)
           for r in jobs.approx_unique_patients_per_doctor_month(spark, source).collect()}
    _, exact_rows = duck_rows(EXACT_PATIENTS, source)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in exact_rows}
    assert set(got) == set(exact)
    within_10 = 0
    for key, (nb, approx) in got.items():
        e_nb, e = exact[key]
        assert nb == e_nb
        if e == 0:
            assert approx == 0
        assert abs(approx - e) <= max(0.25 * e, 2)
        within_10 += abs(approx - e) <= 0.10 * e
    assert within_10 >= 0.95 * len(got)


def _rank_ok(values: list[int], got: int, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_day_percentiles_against_exact_ranks(spark, folder):
    source = data_dir(folder)
    got = {(r.year_month, r.feed): r for r in jobs.advance_booking_lead_days(spark, source).collect()}
    _, rows = duck_rows(LEAD_DAYS, source)
    assert set(got) == {(r[0], r[1]) for r in rows}
    for year_month, feed, leads in rows:
        r = got[(year_month, feed)]
        assert r.pairs == len(leads)
        assert r.same_day_share == pytest.approx(sum(1 for v in leads if v == 0) / len(leads))
        assert _rank_ok(leads, r.median_lead_days, 0.5)
        assert _rank_ok(leads, r.p90_lead_days, 0.9)
