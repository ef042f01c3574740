WITH feed_rows AS (
    SELECT *, 'patient' AS feed, 0 AS feed_rank, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM patient_booking_events
    UNION ALL
    SELECT *, 'external' AS feed, 1 AS feed_rank, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM external_booking_events
),
runs AS (
    SELECT t.d AS run FROM range((SELECT min(run) FROM feed_rows), (SELECT max(run) FROM feed_rows) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
marks AS (
    SELECT f.feed, r.run, (SELECT max(p.created_at) FROM feed_rows p WHERE p.feed = f.feed AND p.run < r.run) AS prev_hw,
           r.run = (SELECT min(run) FROM runs) AS is_first
    FROM runs r, (SELECT DISTINCT feed FROM feed_rows) f
),
taken AS (
    SELECT x.*, m.run AS taken_at
    FROM feed_rows x JOIN marks m ON m.feed = x.feed AND m.run >= x.run
    WHERE m.is_first OR m.prev_hw IS NULL OR x.created_at > m.prev_hw - INTERVAL 1 HOUR
),
last_taken AS (
    SELECT *, max(taken_at) OVER (PARTITION BY booking_event_id) AS last_run FROM taken
)
SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type, last_run AS _loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY created_at DESC, ingested_at DESC, feed_rank DESC) AS rn
    FROM last_taken WHERE taken_at = last_run)
WHERE rn = 1
