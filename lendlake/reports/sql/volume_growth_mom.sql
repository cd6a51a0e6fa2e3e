SELECT cal_year, cal_month,
       sum(t.amount)::DECIMAL(24, 2) AS amount,
       lag(sum(t.amount)) OVER (ORDER BY cal_year, cal_month)::DECIMAL(24, 2) AS prev_amount,
       100 * (sum(t.amount) - prev_amount) / nullif(prev_amount, 0) AS growth_pct
FROM fact_transactions t JOIN dim_calendar USING (date_sk)
GROUP BY 1, 2
