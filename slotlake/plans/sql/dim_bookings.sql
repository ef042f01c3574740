WITH bookings AS (
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM patient_bookings
    UNION ALL
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM external_bookings
)
SELECT * FROM bookings
