WITH days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS d
    EXCEPT SELECT cal_date FROM dim_calendar
), easter_sundays AS (
    SELECT unnest(['2021-04-04', '2022-04-17', '2023-04-09', '2024-03-31', '2025-04-20'])::DATE
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_sk, d AS cal_date,
       year(d)::INT AS cal_year, quarter(d)::INT AS cal_quarter, month(d)::INT AS cal_month, monthname(d) AS month_name,
       week(d)::INT AS iso_week, day(d)::INT AS day_of_month, isodow(d)::INT AS weekday_no, dayname(d) AS day_name,
       isodow(d) > 5 AS is_weekend,
       strftime(d, '%m-%d') IN ('01-01', '05-01', '06-29', '07-28', '07-29',
                                '08-30', '10-08', '11-01', '12-08', '12-25')
           OR d + 3 IN (FROM easter_sundays) OR d + 2 IN (FROM easter_sundays) AS is_holiday,
       day(d) = 15 OR day(d + 1) = 1 AS is_payday,
       day(d + 1) = 1 AS is_month_end
FROM days
