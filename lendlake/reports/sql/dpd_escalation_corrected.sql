WITH readings AS (
    SELECT loan_id, cal_date AS snapshot_on, first_name || ' ' || last_name AS full_name, trunc(avg(dpd))::INT AS dpd
    FROM fact_loans JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
    WHERE is_current
    GROUP BY ALL
)
SELECT *, lag(dpd) OVER loan AS prev_dpd, lag(dpd, 2) OVER loan AS prev2_dpd
FROM readings
WINDOW loan AS (PARTITION BY loan_id ORDER BY snapshot_on, full_name)
QUALIFY dpd > 0 AND dpd > prev_dpd AND prev_dpd > prev2_dpd
    AND date_diff('month', snapshot_on, (SELECT max(cal_date) FROM dim_calendar)) <= 2
