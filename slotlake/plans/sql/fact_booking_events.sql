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
)
SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type FROM events
