SELECT 'patient_bookings' AS table_name, 'booked_by' AS column_name, booked_by AS value, count(*) AS row_count FROM patient_bookings WHERE booked_by IS NOT NULL AND booked_by NOT IN ('patient', 'relative to patient') GROUP BY booked_by
UNION ALL
SELECT 'patient_booking_events' AS table_name, 'event_owner_type' AS column_name, event_owner_type AS value, count(*) AS row_count FROM patient_booking_events WHERE event_owner_type IS NOT NULL AND event_owner_type NOT IN ('patient', 'relative to patient') GROUP BY event_owner_type
UNION ALL
SELECT 'external_bookings' AS table_name, 'booked_by' AS column_name, booked_by AS value, count(*) AS row_count FROM external_bookings WHERE booked_by IS NOT NULL AND booked_by NOT IN ('doctor', 'secretary') GROUP BY booked_by
UNION ALL
SELECT 'external_booking_events' AS table_name, 'event_owner_type' AS column_name, event_owner_type AS value, count(*) AS row_count FROM external_booking_events WHERE event_owner_type IS NOT NULL AND event_owner_type NOT IN ('doctor', 'secretary') GROUP BY event_owner_type
