WITH all_events AS (
    SELECT *, 'patient' AS feed, 0 AS feed_rank FROM patient_booking_events
    UNION ALL
    SELECT *, 'external' AS feed, 1 AS feed_rank FROM external_booking_events
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id
                                     ORDER BY created_at DESC, ingested_at DESC, feed_rank DESC) AS rn
        FROM all_events)
    WHERE rn = 1
),
slots AS (
    SELECT feed, try_strptime(old_value, '%Y-%m-%d %H:%M:%S') AS old_slot,
           try_strptime(new_value, '%Y-%m-%d %H:%M:%S') AS new_slot
    FROM latest WHERE event_type = 'booking-reschedules'
)
SELECT feed, CAST(date_trunc('month', CAST(old_slot AS DATE)) AS DATE) AS year_month, count(*) AS reschedules,
       count_if(old_slot IS NULL OR new_slot IS NULL) AS unparsed_slots,
       count(*) FILTER (WHERE new_slot > old_slot) AS moved_later,
       count(*) FILTER (WHERE new_slot < old_slot) AS moved_earlier,
       avg(CASE WHEN old_slot IS NOT NULL AND new_slot IS NOT NULL
                THEN (epoch(new_slot) - epoch(old_slot)) / 86400.0 END) AS avg_shift_days
FROM slots GROUP BY 1, 2
