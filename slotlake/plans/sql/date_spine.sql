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
)
SELECT date_day FROM spine
