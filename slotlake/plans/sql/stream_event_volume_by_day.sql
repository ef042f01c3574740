WITH both_feeds AS (
    SELECT 'patient' AS feed, * FROM patient_booking_events
    UNION ALL
    SELECT 'external' AS feed, * FROM external_booking_events
)
SELECT feed, CAST(created_at AS DATE) AS event_day, count(*) AS deliveries,
       count(DISTINCT booking_event_id) AS distinct_events,
       count_if(ingested_at > created_at + INTERVAL 1 HOUR) AS late_deliveries
FROM both_feeds GROUP BY feed, CAST(created_at AS DATE)
