WITH both_feeds AS (
    SELECT 'patient' AS feed, * FROM patient_booking_events
    UNION ALL
    SELECT 'external' AS feed, * FROM external_booking_events
)
SELECT feed, booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type, ingested_at FROM both_feeds
WHERE ingested_at > coalesce((SELECT max(ingested_at) FROM both_feeds WHERE ingested_at < TIMESTAMP '2025-07-01 00:00:00'),
                             TIMESTAMP '1900-01-01 00:00:00')
