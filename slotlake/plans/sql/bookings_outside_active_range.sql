WITH bookings AS (
    SELECT 'patient' AS feed, * FROM patient_bookings
    UNION ALL
    SELECT 'external' AS feed, * FROM external_bookings
),
labelled AS (
    SELECT b.feed, b.booking_id, b.calendar_id AS booked_calendar_id, b.booking_date_time,
           CASE
             WHEN b.calendar_id IS NULL THEN 'no_calendar'
             WHEN b.booking_date_time IS NULL THEN 'no_visit_time'
             WHEN c.calendar_id IS NULL THEN 'unknown_calendar'
             WHEN CAST(b.booking_date_time AS DATE) < DATE '2025-01-01'
               OR CAST(b.booking_date_time AS DATE) > DATE '2025-12-31' THEN 'outside_reporting_period'
             WHEN c.created_at IS NULL THEN 'calendar_without_creation_date'
             WHEN date_trunc('month', CAST(b.booking_date_time AS DATE)) < date_trunc('month', CAST(c.created_at AS DATE))
               THEN 'before_calendar_created'
             WHEN c.removed_at IS NOT NULL
              AND date_trunc('month', CAST(b.booking_date_time AS DATE)) > date_trunc('month', CAST(c.removed_at AS DATE))
               THEN 'after_calendar_removed'
           END AS reason
    FROM bookings b LEFT JOIN calendars c ON c.calendar_id = b.calendar_id
)
SELECT * FROM labelled WHERE reason IS NOT NULL
