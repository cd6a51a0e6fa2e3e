WITH quarters AS (
    SELECT cal_year, cal_quarter, sum(overdue)::DECIMAL(24, 2) AS overdue, sum(balance)::DECIMAL(24, 2) AS balance
    FROM fact_loans JOIN dim_calendar USING (date_sk)
    GROUP BY ALL
)
SELECT *,
       overdue / nullif(balance, 0) AS delinquency_rate,
       100 * (overdue - lag(overdue) OVER in_order) / nullif(lag(overdue) OVER in_order, 0) AS change_pct
FROM quarters
WINDOW in_order AS (ORDER BY cal_year, cal_quarter)
