SELECT 'patients' AS table_name, max(created_at) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 AS age_hours, CASE WHEN max(created_at) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM patients
UNION ALL
SELECT 'doctors' AS table_name, max(created_at) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 AS age_hours, CASE WHEN max(created_at) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM doctors
UNION ALL
SELECT 'clinics' AS table_name, CAST(NULL AS TIMESTAMP) AS newest, CAST(NULL AS DOUBLE) AS age_hours, 'skipped' AS status
UNION ALL
SELECT 'calendars' AS table_name, max(created_at) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 AS age_hours, CASE WHEN max(created_at) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(created_at))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM calendars
UNION ALL
SELECT 'patient_bookings' AS table_name, max(booking_date_time) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(booking_date_time))) / 3600000000.0 AS age_hours, CASE WHEN max(booking_date_time) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(booking_date_time))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM patient_bookings
UNION ALL
SELECT 'external_bookings' AS table_name, max(booking_date_time) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(booking_date_time))) / 3600000000.0 AS age_hours, CASE WHEN max(booking_date_time) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(booking_date_time))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM external_bookings
UNION ALL
SELECT 'patient_booking_events' AS table_name, max(ingested_at) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 AS age_hours, CASE WHEN max(ingested_at) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM patient_booking_events
UNION ALL
SELECT 'external_booking_events' AS table_name, max(ingested_at) AS newest, (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 AS age_hours, CASE WHEN max(ingested_at) IS NOT NULL AND (epoch_us(TIMESTAMP '2026-02-01 00:00:00') - epoch_us(max(ingested_at))) / 3600000000.0 <= 24 THEN 'pass' ELSE 'fail' END AS status FROM external_booking_events
