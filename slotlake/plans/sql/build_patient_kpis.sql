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
)
SELECT year_month, nb_of_patient_bookings, nb_of_patient_bookings_w_mobile_app, nb_of_patient_rebookings,
       nb_of_engaged_patients, rebooking_patient_booking_rate, mobile_booking_patient_rate FROM patient_metrics
