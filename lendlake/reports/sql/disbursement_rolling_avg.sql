SELECT cal_year, cal_month,
       sum(principal)::DECIMAL(24, 2) AS amount,
       avg(sum(principal)) OVER recent AS rolling_avg,
       ['below', 'in_line', 'above'][sign(amount * count(*) OVER recent - sum(amount) OVER recent) + 2]
           AS trend_position
FROM fact_loans l JOIN dim_calendar c ON c.date_sk = l.disbursed_date_sk
GROUP BY 1, 2
WINDOW recent AS (ORDER BY cal_year, cal_month ROWS 2 PRECEDING)
