WITH tagged AS (
    SELECT booking_id, patient_id, 'patient' AS feed FROM patient_bookings
    UNION ALL
    SELECT booking_id, patient_id, 'external' AS feed FROM external_bookings
)
SELECT booking_id, count_if(feed = 'patient') AS patient_rows, count_if(feed = 'external') AS external_rows,
       count_if(patient_id IS NULL) = 0 AND count(DISTINCT patient_id) = 1 AS same_patient
FROM tagged
WHERE booking_id IS NOT NULL
GROUP BY booking_id
HAVING count_if(feed = 'patient') > 0 AND count_if(feed = 'external') > 0
