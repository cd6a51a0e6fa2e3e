WITH quarters AS (
    SELECT cal_year, cal_quarter, sum(overdue)::DECIMAL(24, 2) AS overdue, sum(balance)::DECIMAL(24, 2) AS balance
    FROM fact_loans JOIN dim_calendar USING (date_sk)
    GROUP BY ALL
)
SELECT q.*, 100 * (q.overdue - earlier.overdue) / nullif(earlier.overdue, 0) AS change_pct
FROM quarters q ASOF LEFT JOIN quarters earlier ON q.cal_year = earlier.cal_year AND q.cal_quarter > earlier.cal_quarter
