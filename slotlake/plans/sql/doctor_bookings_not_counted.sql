WITH bookings AS (
    SELECT * FROM patient_bookings
    UNION ALL
    SELECT * FROM external_bookings
),
events AS (
    SELECT * FROM (SELECT *, 0 AS feed FROM patient_booking_events UNION ALL SELECT *, 1 FROM external_booking_events)
    QUALIFY row_number() OVER (PARTITION BY booking_event_id ORDER BY created_at DESC, ingested_at DESC, feed DESC) = 1
),
visits AS (
    SELECT *, CAST(booking_date_time AS DATE) AS visit_day, row_number() OVER () AS row_id
    FROM bookings
    WHERE doctor_id IS NOT NULL AND year(booking_date_time) = 2025
),
judged AS (
    SELECT v.row_id, any_value(v.doctor_id) AS doctor_id, CAST(date_trunc('month', any_value(v.visit_day)) AS DATE) AS year_month,
           bool_or(c.calendar_id IS NOT NULL) AS on_grid,
           count(e.booking_event_id) > 0 AS created,
           coalesce(bool_or(lower(e.status) = 'confirmed'), false) AS confirmed,
           coalesce(bool_or(lower(e.status) = 'confirmed' AND CAST(e.created_at AS DATE) = v.visit_day), false) AS same_day
    FROM visits v
    LEFT JOIN calendars c
      ON c.calendar_id = v.calendar_id
     AND date_trunc('month', v.visit_day) BETWEEN date_trunc('month', c.created_at)
                                              AND date_trunc('month', coalesce(c.removed_at, TIMESTAMP '9999-12-31'))
    LEFT JOIN events e
      ON e.event_type = 'booking-created' AND e.booking_id = v.booking_id AND e.calendar_id = v.calendar_id
    GROUP BY v.row_id
)
SELECT year_month, doctor_id, count(*) AS number_of_bookings,
       count(*) FILTER (WHERE NOT on_grid) AS outside_grid,
       count(*) FILTER (WHERE on_grid AND NOT created) AS without_creation,
       count(*) FILTER (WHERE on_grid AND created AND NOT confirmed) AS unconfirmed,
       count(*) FILTER (WHERE on_grid AND confirmed AND NOT same_day) AS created_other_day,
       count(*) FILTER (WHERE on_grid AND same_day) AS counted
FROM judged
GROUP BY year_month, doctor_id
