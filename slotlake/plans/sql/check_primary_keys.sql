WITH bookings AS (
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM patient_bookings
    UNION ALL
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM external_bookings
)
SELECT 'patients' AS table_name, patient_id AS key_value, count(*) AS row_count FROM patients GROUP BY patient_id HAVING patient_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, doctor_id AS key_value, count(*) AS row_count FROM doctors GROUP BY doctor_id HAVING doctor_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'clinics' AS table_name, clinic_id AS key_value, count(*) AS row_count FROM clinics GROUP BY clinic_id HAVING clinic_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'calendars' AS table_name, calendar_id AS key_value, count(*) AS row_count FROM calendars GROUP BY calendar_id HAVING calendar_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient_bookings' AS table_name, booking_id AS key_value, count(*) AS row_count FROM patient_bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'external_bookings' AS table_name, booking_id AS key_value, count(*) AS row_count FROM external_bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'patient_booking_events' AS table_name, booking_event_id AS key_value, count(*) AS row_count FROM patient_booking_events GROUP BY booking_event_id HAVING booking_event_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'external_booking_events' AS table_name, booking_event_id AS key_value, count(*) AS row_count FROM external_booking_events GROUP BY booking_event_id HAVING booking_event_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_bookings' AS table_name, booking_id AS key_value, count(*) AS row_count FROM bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1
