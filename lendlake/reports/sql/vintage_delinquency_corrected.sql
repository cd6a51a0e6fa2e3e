SELECT strftime(lent.cal_date, '%Y-%m') AS cohort_month,
       date_diff('month', lent.cal_date, seen.cal_date)::INT AS age_months,
       sum(l.overdue)::DECIMAL(24, 2) AS overdue,
       sum(l.balance)::DECIMAL(24, 2) AS balance,
       sum(l.overdue) / nullif(sum(l.balance), 0) AS delinquency_rate
FROM fact_loans l
JOIN dim_calendar seen ON seen.date_sk = l.date_sk
JOIN dim_calendar lent ON lent.date_sk = l.disbursed_date_sk
GROUP BY ALL
