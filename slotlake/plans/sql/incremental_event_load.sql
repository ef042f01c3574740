WITH feed_rows AS (
    SELECT *, 'patient' AS feed, 0 AS feed_rank, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM patient_booking_events
    UNION ALL
    SELECT *, 'external' AS feed, 1 AS feed_rank, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM external_booking_events
),
first_run AS (SELECT min(run) AS run FROM feed_rows),
taken AS (
    SELECT r.* FROM feed_rows r
    WHERE r.run = (SELECT run FROM first_run)
       OR NOT EXISTS (SELECT 1 FROM feed_rows p WHERE p.feed = r.feed AND p.run < r.run)
       OR r.created_at > (SELECT max(p.created_at) FROM feed_rows p WHERE p.feed = r.feed AND p.run < r.run)
),
loaded AS (
    SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type, run AS _loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY run DESC, created_at DESC, ingested_at DESC, feed_rank DESC) AS rn FROM taken)
    WHERE rn = 1
)
SELECT * FROM loaded
