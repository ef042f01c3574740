WITH versions AS (
    SELECT 'patient' AS feed, * FROM patient_booking_events
    UNION ALL
    SELECT 'external' AS feed, * FROM external_booking_events
),
per_event AS (
    SELECT feed, booking_event_id, min(created_at) AS first_version, max(created_at) AS last_version,
           count(DISTINCT coalesce(status, '<null>')) AS statuses, count(DISTINCT coalesce(source, '<null>')) AS sources
    FROM versions GROUP BY feed, booking_event_id
    HAVING max(created_at) > min(created_at)
)
SELECT feed, CAST(date_trunc('month', CAST(first_version AS DATE)) AS DATE) AS year_month,
       count(*) AS restated_events, count_if(statuses > 1) AS status_changes,
       count_if(sources > 1) AS source_changes,
       avg((epoch_us(last_version) - epoch_us(first_version)) / 3600000000.0) AS avg_restatement_lag_hours
FROM per_event GROUP BY 1, 2
