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
)
SELECT year_month, number_of_doctors, number_of_engaged_doctors, number_of_new_engaged_doctors,
       nb_of_unique_patient_visits_for_engaged_doctors, nb_of_unique_patient_visits_for_new_engaged_doctors,
       number_of_engaged_doctors_w_at_least_3_patient_bookings,
       number_of_new_engaged_doctors_w_at_least_1_patient_bookings,
       number_of_new_engaged_doctors_w_at_least_2_patient_bookings, percent_of_engaged_doctors,
       perc_of_engaged_doctors_w_at_least_3_patient_bookings,
       perc_of_new_engaged_doctors_w_at_least_1_patient_bookings FROM doctor_metrics
