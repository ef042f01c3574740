WITH stamps AS (
SELECT 'patients' AS table_name, CAST(created_at AS DATE) AS day FROM patients WHERE created_at IS NOT NULL
UNION ALL
SELECT 'doctors' AS table_name, CAST(created_at AS DATE) AS day FROM doctors WHERE created_at IS NOT NULL
UNION ALL
SELECT 'calendars' AS table_name, CAST(created_at AS DATE) AS day FROM calendars WHERE created_at IS NOT NULL
UNION ALL
SELECT 'patient_bookings' AS table_name, CAST(booking_date_time AS DATE) AS day FROM patient_bookings WHERE booking_date_time IS NOT NULL
UNION ALL
SELECT 'external_bookings' AS table_name, CAST(booking_date_time AS DATE) AS day FROM external_bookings WHERE booking_date_time IS NOT NULL
UNION ALL
SELECT 'patient_booking_events' AS table_name, CAST(ingested_at AS DATE) AS day FROM patient_booking_events WHERE ingested_at IS NOT NULL
UNION ALL
SELECT 'external_booking_events' AS table_name, CAST(ingested_at AS DATE) AS day FROM external_booking_events WHERE ingested_at IS NOT NULL
),
counts AS (SELECT table_name, day, count(*) AS n FROM stamps GROUP BY table_name, day),
spans AS (SELECT table_name, min(day) AS lo, max(day) AS hi FROM counts GROUP BY table_name),
days AS (
    SELECT s.table_name, CAST(g.d AS DATE) AS day
    FROM spans s, LATERAL (SELECT * FROM range(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)) g
),
series AS (
    SELECT d.table_name, d.day, coalesce(c.n, 0) AS row_count
    FROM days d LEFT JOIN counts c ON c.table_name = d.table_name AND c.day = d.day
),
stats AS (
    SELECT *,
           count(*) OVER w AS hist,
           avg(row_count) OVER w AS baseline_mean,
           stddev_samp(row_count) OVER w AS baseline_sd
    FROM series
    WINDOW w AS (PARTITION BY table_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
anomalies AS (
    SELECT table_name, day, CAST(row_count AS BIGINT) AS row_count, baseline_mean, baseline_sd,
           CASE WHEN row_count > baseline_mean + 3 * baseline_sd AND row_count > baseline_mean * 1.1 THEN 'spike'
                WHEN row_count < baseline_mean - 3 * baseline_sd AND row_count < baseline_mean * 0.9 THEN 'drop' END AS kind
    FROM stats WHERE hist >= 7
)
SELECT * FROM anomalies WHERE kind IS NOT NULL
