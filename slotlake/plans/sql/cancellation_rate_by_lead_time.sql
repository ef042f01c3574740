WITH all_events AS (
    SELECT *, 0 AS feed_rank FROM patient_booking_events
    UNION ALL
    SELECT *, 1 AS feed_rank FROM external_booking_events
),
events AS (
    SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source,
           calendar_id, event_owner_type
    FROM (SELECT *, row_number() OVER (PARTITION BY booking_event_id
                                       ORDER BY created_at DESC, ingested_at DESC, feed_rank DESC) AS rn
          FROM all_events)
    WHERE rn = 1
),
bookings AS (
    SELECT DISTINCT booking_id, calendar_id, 'patient' AS feed, CAST(booking_date_time AS DATE) AS booking_date_time FROM patient_bookings
    UNION ALL
    SELECT DISTINCT booking_id, calendar_id, 'external' AS feed, CAST(booking_date_time AS DATE) AS booking_date_time FROM external_bookings
),
created AS (
    SELECT booking_id, calendar_id, min(CAST(created_at AS DATE)) AS created_day FROM events
    WHERE event_type = 'booking-created' AND lower(status) = 'confirmed' GROUP BY booking_id, calendar_id
),
banded AS (
    SELECT b.feed,
           CASE WHEN datediff('day', c.created_day, CAST(b.booking_date_time AS DATE)) < 0 THEN 'created after visit'
                WHEN datediff('day', c.created_day, CAST(b.booking_date_time AS DATE)) <= 0 THEN 'same day'
                WHEN datediff('day', c.created_day, CAST(b.booking_date_time AS DATE)) <= 7 THEN '1-7 days'
                WHEN datediff('day', c.created_day, CAST(b.booking_date_time AS DATE)) <= 30 THEN '8-30 days'
                ELSE 'over 30 days' END AS lead_time_band,
           EXISTS (SELECT 1 FROM events x WHERE x.booking_id = b.booking_id AND x.calendar_id = b.calendar_id AND x.event_type = 'booking-cancelled') AS cancelled
    FROM bookings b JOIN created c ON c.booking_id = b.booking_id AND c.calendar_id = b.calendar_id
    WHERE b.booking_date_time IS NOT NULL AND b.booking_id IS NOT NULL
),
per_band AS (
    SELECT feed, lead_time_band, count(*) AS confirmed_bookings, count_if(cancelled) AS cancelled_bookings
    FROM banded GROUP BY 1, 2
)
SELECT *, CASE WHEN confirmed_bookings > 0 THEN CAST((CAST(cancelled_bookings AS HUGEINT) * 2000000 + confirmed_bookings) // (2 * CAST(confirmed_bookings AS HUGEINT)) AS DOUBLE) / 10000 END AS cancellation_percent FROM per_band
