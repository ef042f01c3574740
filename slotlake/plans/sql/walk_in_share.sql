WITH per_clinic AS (
    SELECT c.clinic_id, CAST(date_trunc('month', CAST(b.booking_date_time AS DATE)) AS DATE) AS year_month,
           count(*) AS external_bookings, count_if(coalesce(b.patient_id = 1, false)) AS walk_in_bookings
    FROM external_bookings b JOIN (SELECT DISTINCT calendar_id, clinic_id FROM calendars) c ON c.calendar_id = b.calendar_id
    WHERE b.booking_date_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN external_bookings > 0 THEN CAST((CAST(walk_in_bookings AS HUGEINT) * 2000000 + external_bookings) // (2 * CAST(external_bookings AS HUGEINT)) AS DOUBLE) / 10000 END AS walk_in_percent FROM per_clinic
