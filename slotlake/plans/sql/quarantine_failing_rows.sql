WITH clashes AS (
    SELECT booking_id FROM patient_bookings INTERSECT SELECT booking_id FROM external_bookings
), failing_patients AS (
    SELECT 'patients' AS table_name, patient_id AS row_id, unnest(['patient_name', 'patient_surname', 'created_at']) AS column_name,
           unnest([patient_name IS NULL, patient_surname IS NULL, created_at IS NULL]) AS fails, 'not_null' AS test_kind
    FROM patients
), good_patients AS (
    SELECT patient_id FROM patients
    WHERE patient_name IS NOT NULL AND patient_surname IS NOT NULL AND created_at IS NOT NULL
), failing_calendars AS (
    SELECT 'calendars' AS table_name, calendar_id AS row_id, unnest(['clinic_id', 'doctor_id']) AS column_name,
           unnest([clinic_id IS NOT NULL AND clinic_id NOT IN (SELECT clinic_id FROM clinics),
                   doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors)]) AS fails,
           'foreign_key' AS test_kind
    FROM calendars
), good_calendars AS (
    SELECT calendar_id FROM calendars WHERE calendar_id NOT IN (SELECT row_id FROM failing_calendars WHERE fails)
), bookings AS (
    SELECT 'patient_bookings' AS table_name, *, booked_by NOT IN ('patient', 'relative to patient') AS bad_side FROM patient_bookings
    UNION ALL
    SELECT 'external_bookings', *, booked_by NOT IN ('doctor', 'secretary') FROM external_bookings
), failing_bookings AS (
    SELECT table_name, booking_id AS row_id,
           unnest(['patient_id', 'booking_date_time', 'booked_by', 'booking_id', 'patient_id', 'doctor_id', 'calendar_id']) AS column_name,
           unnest([patient_id IS NULL, table_name = 'patient_bookings' AND booking_date_time IS NULL, bad_side,
                   booking_id IN (SELECT booking_id FROM clashes),
                   patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM good_patients),
                   doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors),
                   calendar_id IS NOT NULL AND calendar_id NOT IN (SELECT calendar_id FROM good_calendars)]) AS fails,
           unnest(['not_null', 'not_null', 'accepted_values', 'primary_key', 'foreign_key', 'foreign_key', 'foreign_key']) AS test_kind
    FROM bookings
), good_bookings AS (
    SELECT booking_id FROM bookings WHERE booking_id NOT IN (SELECT row_id FROM failing_bookings WHERE fails)
), events AS (
    SELECT 'patient_booking_events' AS table_name, booking_event_id, booking_id, calendar_id,
           event_owner_type NOT IN ('patient', 'relative to patient') AS bad_side FROM patient_booking_events
    UNION ALL
    SELECT 'external_booking_events', booking_event_id, booking_id, calendar_id,
           event_owner_type NOT IN ('doctor', 'secretary') FROM external_booking_events
), failing_events AS (
    SELECT table_name, booking_event_id AS row_id,
           unnest(['booking_id', 'event_owner_type', 'booking_id', 'calendar_id']) AS column_name,
           unnest([booking_id IS NULL, bad_side,
                   booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM good_bookings),
                   calendar_id IS NOT NULL AND calendar_id NOT IN (SELECT calendar_id FROM good_calendars)]) AS fails,
           unnest(['not_null', 'accepted_values', 'foreign_key', 'foreign_key']) AS test_kind
    FROM events
)
SELECT table_name, row_id, test_kind, column_name, count(*) AS row_count
FROM (SELECT table_name, row_id, test_kind, column_name, fails FROM failing_patients
      UNION ALL SELECT table_name, row_id, test_kind, column_name, fails FROM failing_calendars
      UNION ALL SELECT table_name, row_id, test_kind, column_name, fails FROM failing_bookings
      UNION ALL SELECT table_name, row_id, test_kind, column_name, fails FROM failing_events)
WHERE fails
GROUP BY ALL
