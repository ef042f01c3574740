WITH spine AS (
    SELECT CAST(t.d AS DATE) AS date_day
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) AS t(d)
),
day_attrs AS (
    SELECT date_day,
           CAST(date_trunc('month', date_day) AS DATE) AS year_month,
           CAST(date_day - CAST(isodow(date_day) - 1 AS INTEGER) AS DATE) AS beginning_of_week,
           CAST(isodow(date_day) AS INTEGER) AS day_of_week
    FROM spine
),
day_weeks AS (
    SELECT *,
           count(*) OVER (PARTITION BY year_month, beginning_of_week) = 7 AS is_full_week,
           CAST(beginning_of_week + 6 AS DATE) AS end_of_week
    FROM day_attrs
),
month_weeks AS (
    SELECT year_month, count(DISTINCT CASE WHEN is_full_week THEN beginning_of_week END) AS number_of_full_weeks
    FROM day_weeks GROUP BY year_month
),
dates AS (
    SELECT w.date_day, w.year_month, w.is_full_week, w.beginning_of_week, w.day_of_week, w.end_of_week,
           CAST(m.number_of_full_weeks AS BIGINT) AS number_of_full_weeks
    FROM day_weeks w JOIN month_weeks m ON m.year_month = w.year_month
),
bookings AS (
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM patient_bookings
    UNION ALL
    SELECT booking_id, patient_id, booking_type, booked_by, calendar_id AS booked_calendar_id,
           doctor_id, booking_date_time
    FROM external_bookings
),
cal AS (
    SELECT calendar_id, created_at, coalesce(removed_at, TIMESTAMP '9999-12-31 00:00:00') AS removed_at
    FROM calendars
),
grid AS (
    SELECT d.*, c.calendar_id
    FROM dates d
    JOIN cal c
      ON d.year_month BETWEEN CAST(date_trunc('month', CAST(c.created_at AS DATE)) AS DATE)
                          AND CAST(date_trunc('month', CAST(c.removed_at AS DATE)) AS DATE)
    WHERE d.year_month <= DATE '2025-12-01'
),
daily AS (
    SELECT g.date_day, g.year_month, g.is_full_week, g.beginning_of_week, g.end_of_week, g.calendar_id,
           g.number_of_full_weeks, b.booking_id, b.patient_id, b.booking_type, b.booked_by,
           b.booked_calendar_id, b.doctor_id, b.booking_date_time,
           md5(concat_ws('-', coalesce(CAST(g.date_day AS VARCHAR), '_null_'),
                         coalesce(CAST(g.calendar_id AS VARCHAR), '_null_'),
                         coalesce(CAST(b.booking_id AS VARCHAR), '_null_'))) AS booking_calendar_daily_pk
    FROM grid g
    LEFT JOIN bookings b
      ON CAST(b.booking_date_time AS DATE) = g.date_day AND b.booked_calendar_id = g.calendar_id
),
all_events AS (
    SELECT *, 0 AS feed_rank FROM patient_booking_events
    UNION ALL
    SELECT *, 1 AS feed_rank FROM external_booking_events
),
events AS (
    SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source,
           calendar_id, event_owner_type
    FROM (SELECT *, row_number() OVER (PARTITION BY booking_event_id
                                       ORDER BY created_at DESC, ingested_at DESC, feed_rank DESC) AS rn
          FROM all_events)
    WHERE rn = 1
),
pairs AS (
    SELECT dl.date_day, dl.year_month, dl.beginning_of_week, dl.is_full_week, dl.calendar_id,
           dl.booking_id, dl.patient_id, dl.doctor_id, dl.booked_by, e.booking_event_id, e.source,
           coalesce(lower(e.source) = 'mobile app', false) AS is_mobile
    FROM daily dl
    JOIN events e
      ON e.booking_id = dl.booking_id AND e.calendar_id = dl.calendar_id AND CAST(e.created_at AS DATE) = dl.date_day
    WHERE e.event_type = 'booking-created' AND lower(e.status) = 'confirmed'
),
weekly AS (
    SELECT year_month, beginning_of_week, doctor_id, count(*) AS number_of_bookings,
           count_if(is_mobile) AS number_of_bookings_w_mobile_app,
           count(*) >= 5 AND count_if(is_mobile) >= 1 AS is_engaged_week
    FROM pairs
    WHERE booked_by = 'doctor' AND doctor_id IS NOT NULL AND is_full_week
    GROUP BY year_month, beginning_of_week, doctor_id
),
doctor_months AS (
    SELECT DISTINCT year_month, doctor_id FROM daily WHERE doctor_id IS NOT NULL
),
monthly AS (
    SELECT p.year_month, p.doctor_id, mw.number_of_full_weeks,
           (SELECT count(*) FROM weekly w
             WHERE w.year_month = p.year_month AND w.doctor_id = p.doctor_id AND w.is_engaged_week)
             AS n_engaged
    FROM doctor_months p JOIN month_weeks mw ON mw.year_month = p.year_month
),
monthly_flags AS (
    SELECT year_month, doctor_id, CAST(number_of_full_weeks AS BIGINT) AS number_of_full_weeks,
           CAST(CASE WHEN n_engaged > 0 THEN n_engaged END AS BIGINT) AS count_of_engagement_week,
           coalesce(CASE WHEN n_engaged > 0 THEN n_engaged END >= number_of_full_weeks, false) AS is_engaged_month
    FROM monthly
),
fde AS (
    SELECT year_month, doctor_id, count_of_engagement_week, is_engaged_month,
           (SELECT min(m2.year_month) FROM monthly_flags m2
             WHERE m2.doctor_id = m.doctor_id AND m2.year_month <= m.year_month AND m2.is_engaged_month)
             AS first_engaged_month
    FROM monthly_flags m
),
fact_doctors AS (
    SELECT *, coalesce(first_engaged_month = year_month, false) AS is_first_engaged_month FROM fde
),
doctor_counts AS (
    SELECT year_month, doctor_id, count(booking_id) AS nb, count(DISTINCT patient_id) AS np
    FROM pairs WHERE doctor_id IS NOT NULL
    GROUP BY year_month, doctor_id
),
mart_monthly AS (
    SELECT c.year_month, c.doctor_id, f.is_engaged_month, f.first_engaged_month, f.is_first_engaged_month,
           c.nb AS nb_of_bookings, c.np AS nb_of_unique_patient_visits,
           CASE WHEN f.is_first_engaged_month THEN c.nb ELSE 0 END AS nb_of_bookings_first_engaged_month,
           CASE WHEN f.is_first_engaged_month THEN c.np ELSE 0 END AS nb_of_unique_patient_visits_first_engaged_month,
           CASE WHEN f.is_engaged_month THEN c.nb ELSE 0 END AS nb_of_bookings_engaged_month,
           CASE WHEN f.is_engaged_month THEN c.np ELSE 0 END AS nb_of_unique_patient_visits_engaged_month
    FROM doctor_counts c
    LEFT JOIN fact_doctors f ON f.year_month = c.year_month AND f.doctor_id = c.doctor_id
),
mart_monthly_flags AS (
    SELECT *,
           nb_of_unique_patient_visits_engaged_month >= 3 AS has_at_least_3_patient_bookings_in_engaged_month,
           nb_of_unique_patient_visits_first_engaged_month >= 1 AS has_at_least_1_patient_bookings_in_first_engaged_month,
           nb_of_unique_patient_visits_first_engaged_month >= 2 AS has_at_least_2_patient_bookings_in_first_engaged_month
    FROM mart_monthly
),
doctor_metric_counts AS (
    SELECT year_month,
           count(doctor_id) AS number_of_doctors,
           count_if(is_engaged_month) AS number_of_engaged_doctors,
           count_if(is_first_engaged_month) AS number_of_new_engaged_doctors,
           CAST(sum(CASE WHEN is_engaged_month THEN nb_of_unique_patient_visits_engaged_month END) AS BIGINT)
             AS nb_of_unique_patient_visits_for_engaged_doctors,
           CAST(sum(CASE WHEN is_engaged_month THEN nb_of_unique_patient_visits_first_engaged_month END) AS BIGINT)
             AS nb_of_unique_patient_visits_for_new_engaged_doctors,
           count_if(has_at_least_3_patient_bookings_in_engaged_month)
             AS number_of_engaged_doctors_w_at_least_3_patient_bookings,
           count_if(has_at_least_1_patient_bookings_in_first_engaged_month)
             AS number_of_new_engaged_doctors_w_at_least_1_patient_bookings,
           count_if(has_at_least_2_patient_bookings_in_first_engaged_month)
             AS number_of_new_engaged_doctors_w_at_least_2_patient_bookings
    FROM mart_monthly_flags GROUP BY year_month
),
doctor_metrics AS (
    SELECT *,
           CASE WHEN number_of_doctors > 0 THEN CAST((CAST(number_of_engaged_doctors AS HUGEINT) * 2000000 + number_of_doctors) // (2 * CAST(number_of_doctors AS HUGEINT)) AS DOUBLE) / 10000 END AS percent_of_engaged_doctors,
           CASE WHEN number_of_engaged_doctors > 0 THEN CAST((CAST(number_of_engaged_doctors_w_at_least_3_patient_bookings AS HUGEINT) * 2000000 + number_of_engaged_doctors) // (2 * CAST(number_of_engaged_doctors AS HUGEINT)) AS DOUBLE) / 10000 END
             AS perc_of_engaged_doctors_w_at_least_3_patient_bookings,
           CASE WHEN number_of_new_engaged_doctors > 0 THEN CAST((CAST(number_of_new_engaged_doctors_w_at_least_1_patient_bookings AS HUGEINT) * 2000000 + number_of_new_engaged_doctors) // (2 * CAST(number_of_new_engaged_doctors AS HUGEINT)) AS DOUBLE) / 10000 END
             AS perc_of_new_engaged_doctors_w_at_least_1_patient_bookings
    FROM doctor_metric_counts
),
instances AS (
    SELECT * FROM pairs WHERE booked_by LIKE '%patient%'
),
ordered AS (
    SELECT *, lag(date_day) OVER (PARTITION BY patient_id ORDER BY date_day, booking_id, booking_event_id) AS prev_date
    FROM instances
),
patient_months AS (
    SELECT year_month, patient_id, count(*) AS number_of_bookings,
           count_if(is_mobile) AS number_of_bookings_w_mobile_app,
           coalesce(bool_or(datediff('day', prev_date, date_day) <= 30), false) AS is_rebooking,
           coalesce(bool_or(datediff('month', prev_date, date_day) = 1), false) AS follows_active_month
    FROM ordered GROUP BY year_month, patient_id
),
fact_patients AS (
    SELECT year_month, patient_id, number_of_bookings, number_of_bookings_w_mobile_app, is_rebooking,
           follows_active_month AND number_of_bookings >= 2 AND number_of_bookings_w_mobile_app >= 1
             AS is_engaged_month,
           follows_active_month
    FROM patient_months
),
patient_metric_counts AS (
    SELECT year_month, CAST(sum(number_of_bookings) AS BIGINT) AS nb_of_patient_bookings,
           CAST(sum(number_of_bookings_w_mobile_app) AS BIGINT) AS nb_of_patient_bookings_w_mobile_app,
           count_if(is_rebooking) AS nb_of_patient_rebookings, count_if(is_engaged_month) AS nb_of_engaged_patients
    FROM fact_patients GROUP BY year_month
),
patient_metrics AS (
    SELECT *,
           CASE WHEN nb_of_patient_bookings > 0 THEN CAST((CAST(nb_of_patient_rebookings AS HUGEINT) * 2000000 + nb_of_patient_bookings) // (2 * CAST(nb_of_patient_bookings AS HUGEINT)) AS DOUBLE) / 10000 END AS rebooking_patient_booking_rate,
           CASE WHEN nb_of_patient_bookings > 0 THEN CAST((CAST(nb_of_patient_bookings_w_mobile_app AS HUGEINT) * 2000000 + nb_of_patient_bookings) // (2 * CAST(nb_of_patient_bookings AS HUGEINT)) AS DOUBLE) / 10000 END AS mobile_booking_patient_rate
    FROM patient_metric_counts
),
p_rows AS (
    SELECT *, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM patient_booking_events
),
p_taken AS (
    SELECT r.* FROM p_rows r
    WHERE NOT EXISTS (SELECT 1 FROM p_rows p WHERE p.run < r.run)
       OR r.created_at > (SELECT max(p.created_at) FROM p_rows p WHERE p.run < r.run)
),
p_loaded AS (
    SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type, run AS _loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY run DESC, created_at DESC, ingested_at DESC) AS rn
        FROM p_taken)
    WHERE rn = 1
),
e_rows AS (
    SELECT *, CAST(CAST(ingested_at AS DATE) + 1 AS TIMESTAMP) AS run FROM external_booking_events
),
e_taken AS (
    SELECT r.* FROM e_rows r
    WHERE NOT EXISTS (SELECT 1 FROM e_rows p WHERE p.run < r.run)
       OR r.created_at > (SELECT max(p.created_at) FROM e_rows p WHERE p.run < r.run)
),
e_loaded AS (
    SELECT booking_event_id, booking_id, event_type, old_value, new_value, status, created_at, source, calendar_id, event_owner_type, run AS _loaded_at FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_event_id ORDER BY run DESC, created_at DESC, ingested_at DESC) AS rn
        FROM e_taken)
    WHERE rn = 1
),
results AS (
SELECT 'primary_key' AS test_kind, 'stg_patients' AS table_name, 'patient_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM patients GROUP BY patient_id HAVING patient_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_doctors' AS table_name, 'doctor_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM doctors GROUP BY doctor_id HAVING doctor_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_clinics' AS table_name, 'clinic_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM clinics GROUP BY clinic_id HAVING clinic_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_calendars' AS table_name, 'calendar_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM calendars GROUP BY calendar_id HAVING calendar_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_patient_bookings' AS table_name, 'booking_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM patient_bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_external_bookings' AS table_name, 'booking_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM external_bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_patient_booking_events' AS table_name, 'booking_event_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM p_loaded GROUP BY booking_event_id HAVING booking_event_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'stg_external_booking_events' AS table_name, 'booking_event_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM e_loaded GROUP BY booking_event_id HAVING booking_event_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'dim_patients' AS table_name, 'patient_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM patients GROUP BY patient_id HAVING patient_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'dim_doctors' AS table_name, 'doctor_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM doctors GROUP BY doctor_id HAVING doctor_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'dim_clinics' AS table_name, 'clinic_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM clinics GROUP BY clinic_id HAVING clinic_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'dim_calendars' AS table_name, 'calendar_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM calendars GROUP BY calendar_id HAVING calendar_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'dim_bookings' AS table_name, 'booking_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM bookings GROUP BY booking_id HAVING booking_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'primary_key' AS test_kind, 'fact_booking_events' AS table_name, 'booking_event_id' AS column_name, CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM events GROUP BY booking_event_id HAVING booking_event_id IS NULL OR count(*) > 1)), 0) AS BIGINT) AS failures
UNION ALL
SELECT 'not_null', 'stg_patients', 'patient_name', (SELECT count(*) FROM patients WHERE patient_name IS NULL)
UNION ALL
SELECT 'not_null', 'stg_patients', 'patient_surname', (SELECT count(*) FROM patients WHERE patient_surname IS NULL)
UNION ALL
SELECT 'not_null', 'stg_patients', 'created_at', (SELECT count(*) FROM patients WHERE created_at IS NULL)
UNION ALL
SELECT 'not_null', 'stg_patient_bookings', 'patient_id', (SELECT count(*) FROM patient_bookings WHERE patient_id IS NULL)
UNION ALL
SELECT 'not_null', 'stg_external_bookings', 'patient_id', (SELECT count(*) FROM external_bookings WHERE patient_id IS NULL)
UNION ALL
SELECT 'not_null', 'stg_patient_bookings', 'booking_date_time', (SELECT count(*) FROM patient_bookings WHERE booking_date_time IS NULL)
UNION ALL
SELECT 'not_null', 'stg_patient_booking_events', 'booking_id', (SELECT count(*) FROM p_loaded WHERE booking_id IS NULL)
UNION ALL
SELECT 'not_null', 'stg_external_booking_events', 'booking_id', (SELECT count(*) FROM e_loaded WHERE booking_id IS NULL)
UNION ALL
SELECT 'not_null', 'dim_patients', 'patient_name', (SELECT count(*) FROM patients WHERE patient_name IS NULL)
UNION ALL
SELECT 'not_null', 'dim_patients', 'patient_surname', (SELECT count(*) FROM patients WHERE patient_surname IS NULL)
UNION ALL
SELECT 'not_null', 'dim_patients', 'created_at', (SELECT count(*) FROM patients WHERE created_at IS NULL)
UNION ALL
SELECT 'not_null', 'dim_dates', 'date_day', (SELECT count(*) FROM dates WHERE date_day IS NULL)
UNION ALL
SELECT 'not_null', 'fact_booking_calendar_daily', 'booking_calendar_daily_pk', (SELECT count(*) FROM daily WHERE booking_calendar_daily_pk IS NULL)
UNION ALL
SELECT 'unique', 'dim_dates', 'date_day', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dates WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'unique', 'fact_booking_calendar_daily', 'booking_calendar_daily_pk', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM daily WHERE booking_calendar_daily_pk IS NOT NULL GROUP BY booking_calendar_daily_pk HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'unique', 'mart_doctors_metrics', 'year_month', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM doctor_metrics WHERE year_month IS NOT NULL GROUP BY year_month HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'unique', 'mart_patient_metrics', 'year_month', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM patient_metrics WHERE year_month IS NOT NULL GROUP BY year_month HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'composite_key', 'fact_doctors_engagement', 'year_month,doctor_id', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_doctors GROUP BY year_month, doctor_id HAVING year_month IS NULL OR doctor_id IS NULL OR count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'composite_key', 'fact_patients_engagement', 'year_month,patient_id', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM fact_patients GROUP BY year_month, patient_id HAVING year_month IS NULL OR patient_id IS NULL OR count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'composite_key', 'mart_doctors_monthly', 'year_month,doctor_id', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM mart_monthly_flags GROUP BY year_month, doctor_id HAVING year_month IS NULL OR doctor_id IS NULL OR count(*) > 1)), 0) AS BIGINT)
UNION ALL
SELECT 'foreign_key', 'dim_bookings', 'patient_id', (SELECT count(*) FROM bookings x WHERE x.patient_id IS NOT NULL AND x.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_calendar_daily', 'patient_id', (SELECT count(*) FROM daily x WHERE x.patient_id IS NOT NULL AND x.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_patients_engagement', 'patient_id', (SELECT count(*) FROM fact_patients x WHERE x.patient_id IS NOT NULL AND x.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'dim_bookings', 'doctor_id', (SELECT count(*) FROM bookings x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'dim_calendars', 'doctor_id', (SELECT count(*) FROM calendars x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_calendar_daily', 'doctor_id', (SELECT count(*) FROM daily x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_doctors_engagement', 'doctor_id', (SELECT count(*) FROM fact_doctors x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'mart_doctors_monthly', 'doctor_id', (SELECT count(*) FROM mart_monthly_flags x WHERE x.doctor_id IS NOT NULL AND x.doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'dim_bookings', 'booked_calendar_id', (SELECT count(*) FROM bookings x WHERE x.booked_calendar_id IS NOT NULL AND x.booked_calendar_id NOT IN (SELECT calendar_id FROM calendars WHERE calendar_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_calendar_daily', 'calendar_id', (SELECT count(*) FROM daily x WHERE x.calendar_id IS NOT NULL AND x.calendar_id NOT IN (SELECT calendar_id FROM calendars WHERE calendar_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_events', 'calendar_id', (SELECT count(*) FROM events x WHERE x.calendar_id IS NOT NULL AND x.calendar_id NOT IN (SELECT calendar_id FROM calendars WHERE calendar_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_calendar_daily', 'booking_id', (SELECT count(*) FROM daily x WHERE x.booking_id IS NOT NULL AND x.booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'fact_booking_events', 'booking_id', (SELECT count(*) FROM events x WHERE x.booking_id IS NOT NULL AND x.booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL))
UNION ALL
SELECT 'foreign_key', 'dim_calendars', 'clinic_id', (SELECT count(*) FROM calendars x WHERE x.clinic_id IS NOT NULL AND x.clinic_id NOT IN (SELECT clinic_id FROM clinics WHERE clinic_id IS NOT NULL))
UNION ALL
SELECT 'accepted_values', 'stg_patient_bookings', 'booked_by', (SELECT count(*) FROM patient_bookings WHERE booked_by IS NOT NULL AND booked_by NOT IN ('patient', 'relative to patient'))
UNION ALL
SELECT 'accepted_values', 'stg_patient_booking_events', 'event_owner_type', (SELECT count(*) FROM p_loaded WHERE event_owner_type IS NOT NULL AND event_owner_type NOT IN ('patient', 'relative to patient'))
UNION ALL
SELECT 'accepted_values', 'stg_external_bookings', 'booked_by', (SELECT count(*) FROM external_bookings WHERE booked_by IS NOT NULL AND booked_by NOT IN ('doctor', 'secretary'))
UNION ALL
SELECT 'accepted_values', 'stg_external_booking_events', 'event_owner_type', (SELECT count(*) FROM e_loaded WHERE event_owner_type IS NOT NULL AND event_owner_type NOT IN ('doctor', 'secretary'))
)
SELECT test_kind, table_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results
