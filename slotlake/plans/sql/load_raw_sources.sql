SELECT 'patients' AS table_name, count(*) AS row_count, 6 AS column_count FROM patients
UNION ALL
SELECT 'doctors' AS table_name, count(*) AS row_count, 8 AS column_count FROM doctors
UNION ALL
SELECT 'clinics' AS table_name, count(*) AS row_count, 4 AS column_count FROM clinics
UNION ALL
SELECT 'calendars' AS table_name, count(*) AS row_count, 11 AS column_count FROM calendars
UNION ALL
SELECT 'patient_bookings' AS table_name, count(*) AS row_count, 7 AS column_count FROM patient_bookings
UNION ALL
SELECT 'external_bookings' AS table_name, count(*) AS row_count, 7 AS column_count FROM external_bookings
UNION ALL
SELECT 'patient_booking_events' AS table_name, count(*) AS row_count, 10 AS column_count FROM patient_booking_events
UNION ALL
SELECT 'external_booking_events' AS table_name, count(*) AS row_count, 10 AS column_count FROM external_booking_events
