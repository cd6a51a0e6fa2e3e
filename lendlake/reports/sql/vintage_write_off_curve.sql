WITH loans AS (
    SELECT min(lent.cal_date) AS lent_on, min(seen.cal_date) FILTER (is_written_off) AS lost_on
    FROM fact_loans l
    JOIN dim_calendar seen ON seen.date_sk = l.date_sk
    JOIN dim_calendar lent ON lent.date_sk = l.disbursed_date_sk
    GROUP BY loan_id
), ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', lent_on, (SELECT max(cal_date) FROM dim_calendar)))) AS age
    FROM loans
)
SELECT strftime(lent_on, '%Y-%m') AS cohort_month,
       age::INT AS age_months,
       count(*) AS cohort_loans,
       count(*) FILTER (date_diff('month', lent_on, lost_on) <= age) AS written_off_loans,
       written_off_loans / cohort_loans AS write_off_rate
FROM ages
GROUP BY 1, 2
