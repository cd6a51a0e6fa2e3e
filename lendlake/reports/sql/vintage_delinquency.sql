SELECT strftime(seen.cal_date, '%Y-%m') AS cohort_month,
       date_diff('month', lent.cal_date, seen.cal_date)::INT AS age_months,
       sum(overdue) / nullif(sum(balance), 0) AS delinquency_rate
FROM fact_loans l
JOIN dim_calendar seen ON seen.date_sk = l.date_sk
JOIN dim_calendar lent ON lent.date_sk = l.disbursed_date_sk
GROUP BY ALL
