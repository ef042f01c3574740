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
util AS (
    SELECT calendar_id, year_month, count(DISTINCT date_day) AS active_days,
           count(DISTINCT CASE WHEN booking_id IS NOT NULL THEN date_day END) AS booked_days,
           count(booking_id) AS bookings
    FROM daily GROUP BY calendar_id, year_month
),
per_clinic AS (
    SELECT c.clinic_id, u.year_month, count(*) AS calendars, CAST(sum(u.active_days) AS BIGINT) AS active_calendar_days,
           CAST(sum(u.booked_days) AS BIGINT) AS booked_calendar_days, CAST(sum(u.bookings) AS BIGINT) AS bookings
    FROM util u JOIN (SELECT DISTINCT calendar_id, clinic_id FROM calendars) c ON c.calendar_id = u.calendar_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN active_calendar_days > 0 THEN CAST((CAST(booked_calendar_days AS HUGEINT) * 2000000 + active_calendar_days) // (2 * CAST(active_calendar_days AS HUGEINT)) AS DOUBLE) / 10000 END AS utilisation_percent FROM per_clinic
