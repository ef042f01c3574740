SELECT 'patients' AS table_name, 'patient_name' AS column_name, count_if(patient_name IS NULL) AS null_rows, count_if(patient_name IS NULL) = 0 AS passed FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'patient_surname' AS column_name, count_if(patient_surname IS NULL) AS null_rows, count_if(patient_surname IS NULL) = 0 AS passed FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'created_at' AS column_name, count_if(created_at IS NULL) AS null_rows, count_if(created_at IS NULL) = 0 AS passed FROM patients
UNION ALL
SELECT 'patient_bookings' AS table_name, 'patient_id' AS column_name, count_if(patient_id IS NULL) AS null_rows, count_if(patient_id IS NULL) = 0 AS passed FROM patient_bookings
UNION ALL
SELECT 'external_bookings' AS table_name, 'patient_id' AS column_name, count_if(patient_id IS NULL) AS null_rows, count_if(patient_id IS NULL) = 0 AS passed FROM external_bookings
UNION ALL
SELECT 'patient_bookings' AS table_name, 'booking_date_time' AS column_name, count_if(booking_date_time IS NULL) AS null_rows, count_if(booking_date_time IS NULL) = 0 AS passed FROM patient_bookings
UNION ALL
SELECT 'patient_booking_events' AS table_name, 'booking_id' AS column_name, count_if(booking_id IS NULL) AS null_rows, count_if(booking_id IS NULL) = 0 AS passed FROM patient_booking_events
UNION ALL
SELECT 'external_booking_events' AS table_name, 'booking_id' AS column_name, count_if(booking_id IS NULL) AS null_rows, count_if(booking_id IS NULL) = 0 AS passed FROM external_booking_events
