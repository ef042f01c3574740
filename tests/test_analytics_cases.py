"""Analytics on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from slotlake.operators import analytics, dimensions, grid
from slotlake.operators.events import latest_versions, stacked_feeds
from tests.builders import D, T, booking, calendar, event, raw_tables


def bookings_of(raw):
    return dimensions.dim_bookings(raw.patient_bookings, raw.external_bookings, with_feed=True)


def test_every_booking_off_the_grid_has_its_reason(spark):
    visit = T(2025, 5, 10, 9)
    raw = raw_tables(spark, calendars=[calendar(1, 7, T(2025, 4, 20), T(2025, 6, 2)), calendar(2, 7, None)], patient_bookings=[
        booking(1, 1, 1, 7, visit), booking(2, 1, None, 7, visit), booking(3, 1, 1, 7, None), booking(4, 1, 9, 7, visit),
        booking(5, 1, 1, 7, T(2024, 12, 31, 9)), booking(6, 1, 1, 7, T(2025, 3, 31, 9)), booking(7, 1, 1, 7, T(2025, 7, 1, 9)),
        booking(8, 1, 2, 7, visit), booking(9, 1, 1, 7, T(2025, 4, 1, 9))])
    got = analytics.bookings_outside_active_range(bookings_of(raw), raw.calendars, D(2025, 1, 1), D(2026, 1, 1), D(2025, 12, 31))
    assert {r.booking_id: r.reason for r in got.collect()} == {
        2: "no_calendar", 3: "no_visit_time", 4: "unknown_calendar", 5: "outside_reporting_period",
        6: "before_calendar_created", 7: "after_calendar_removed", 8: "calendar_without_creation_date"}


def test_cancellations_of_the_other_feed_do_not_count(spark):
    visit, made = T(2025, 5, 10, 9), T(2025, 5, 8, 9)
    raw = raw_tables(
        spark, patient_bookings=[booking(1, 1, 1, 7, visit), booking(1, 1, 1, 7, visit), booking(2, 1, 1, 7, visit)],
        external_bookings=[booking(1, 2, 2, 8, visit)],
        patient_booking_events=[event(1, 1, 1, made), event(2, 2, 1, visit)],
        external_booking_events=[event(3, 1, 2, made), event(4, 1, 2, made, status="cancelled", event_type="booking-cancelled")])
    events = latest_versions(stacked_feeds(raw.patient_booking_events, raw.external_booking_events))
    got = analytics.cancellation_rate_by_lead_time(bookings_of(raw), events)
    assert sorted(map(tuple, got.collect())) == [
        ("external", "1-7 days", 1, 1, 100.0), ("patient", "1-7 days", 1, 0, 0.0), ("patient", "same day", 1, 0, 0.0)]


def test_restatements_see_values_that_appear_or_vanish(spark):
    first, later = T(2025, 5, 1, 9), T(2025, 5, 1, 12)
    raw = raw_tables(spark, patient_booking_events=[
        event(1, 1, 1, first, status=None), event(1, 1, 1, later, status="confirmed"),
        event(2, 1, 1, first, source=None), event(2, 1, 1, later, source=None),
        event(3, 1, 1, first, source="phone"), event(3, 1, 1, later, source="website"), event(4, 1, 1, first)])
    got = analytics.event_restatements(stacked_feeds(raw.patient_booking_events, raw.external_booking_events))
    assert list(map(tuple, got.collect())) == [("patient", D(2025, 5, 1), 3, 1, 1, 3.0)]


def test_bookings_without_patient_count_no_patient(spark):
    engagement = spark.createDataFrame(
        [(D(2025, 5, 1), 5, 3, 1, True, True), (D(2025, 5, 1), None, 9, 4, True, True), (D(2025, 5, 1), 6, 1, 0, False, False)],
        "year_month date, patient_id long, number_of_bookings long, number_of_bookings_w_mobile_app long, is_rebooking boolean, is_engaged_month boolean")
    patients = spark.createDataFrame([(5, 40, "F")], "patient_id long, patient_age int, gender string")
    got = {r[1:3]: r[3:] for r in map(tuple, analytics.patient_engagement_by_segment(engagement, patients).collect())}
    assert got == {("35-49", "female"): (1, 1, 1, 3, 1), ("unknown", "unknown"): (1, 0, 0, 1, 0),
                   ("no patient id", "no patient id"): (0, 0, 0, 9, 4)}


def test_churn_leaves_out_the_last_month(spark):
    months = [D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1)]
    engaged = {1: (True, True, True), 2: (True, False, True), 3: (True, True, False)}
    rows = [(m, d, e) for d, es in engaged.items() for m, e in zip(months, es)]
    got = analytics.doctor_engagement_churn(
        spark.createDataFrame(rows, "year_month date, doctor_id long, is_engaged_month boolean"), months[-1])
    assert sorted(map(tuple, got.collect())) == [(months[0], 3, 2, 1, 33.3333), (months[1], 2, 1, 1, 50.0)]


def test_shortfall_counts_weeks_without_bookings(spark):
    may = D(2025, 5, 1)
    monthly = spark.createDataFrame([(may, 1, 3, 1, False), (may, 2, 3, None, False), (may, 3, 3, 3, True)],
                                    "year_month date, doctor_id long, number_of_full_weeks long, count_of_engagement_week long, is_engaged_month boolean")
    weekly = spark.createDataFrame([(may, 1, 9, 2), (may, 1, 3, 0)],
                                   "year_month date, doctor_id long, number_of_bookings long, number_of_bookings_w_mobile_app long")
    got = analytics.doctor_engagement_shortfall(monthly, weekly)
    assert sorted(map(tuple, got.collect())) == [(may, 1, 3, 2, 7, 2), (may, 2, 3, 3, 15, 3)]


def test_lifecycle_follows_the_latest_versions(spark):
    day = lambda n: T(2025, 5, n, 9)
    raw = raw_tables(
        spark, patient_bookings=[booking(1, 1, 1, 7, day(20)), booking(1, 1, 1, 7, day(20)), booking(2, 1, 1, 7, day(21))],
        external_bookings=[booking(1, 2, 2, 8, day(22))],
        patient_booking_events=[event(1, 1, 1, day(1)), event(2, 1, 1, day(2), event_type="booking-reschedules"),
                                event(3, 1, 1, day(3), event_type="booking-cancelled", status="cancelled"),
                                event(3, 1, 1, day(4), event_type="booking-reschedules", status=None), event(9, 5, 1, day(1))])
    got = analytics.booking_lifecycle(bookings_of(raw), stacked_feeds(raw.patient_booking_events, raw.external_booking_events))
    assert sorted(map(tuple, got.collect())) == [
        ("external", 1, 2, day(22), None, 0, 0, None, None, None, None),
        ("patient", 1, 1, day(20), day(1), 3, 2, None, "booking-reschedules", day(4), None),
        ("patient", 2, 1, day(21), None, 0, 0, None, None, None, None)]


def test_bookings_fall_under_the_first_reason(spark):
    visit, before = T(2025, 5, 10, 9), T(2025, 5, 8, 9)
    raw = raw_tables(
        spark, calendars=[calendar(1, 7, T(2025, 4, 20), T(2025, 6, 2))],
        patient_bookings=[booking(i, 1, 1, 7, visit) for i in (1, 1, 2, 3, 4, 5)] + [
            booking(6, 1, 1, 7, T(2025, 7, 1, 9)), booking(7, 1, None, 7, visit), booking(8, 1, 1, None, visit), booking(9, 1, 1, 7, None)],
        patient_booking_events=[
            event(1, 1, 1, before), event(2, 1, 1, visit, status="Confirmed"), event(3, 2, 1, before), event(4, 3, 1, visit, status="confirmed "),
            event(5, 3, 1, visit, status=None), event(6, 4, 2, visit), event(7, 5, 1, visit, event_type="booking-cancelled")])
    events = latest_versions(stacked_feeds(raw.patient_booking_events, raw.external_booking_events))
    start, end = D(2025, 1, 1), D(2026, 1, 1)
    months = grid.calendar_months(raw.calendars, start, end, D(2025, 12, 31))
    got = analytics.doctor_bookings_not_counted(bookings_of(raw), months, events, start, end)
    assert sorted(map(tuple, got.collect())) == [(D(2025, 5, 1), 7, 7, 1, 2, 1, 1, 2), (D(2025, 7, 1), 7, 1, 1, 0, 0, 0, 0)]
