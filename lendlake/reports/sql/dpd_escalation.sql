WITH readings AS (
    SELECT loan_id, cal_date AS snapshot_on, first_name || ' ' || last_name AS full_name, cal_year, cal_month,
           trunc(avg(dpd))::INT AS dpd
    FROM fact_loans JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
    WHERE is_current
    GROUP BY ALL
)
SELECT *,
       lag(dpd) OVER loan AS prev_dpd,
       lag(dpd, 2) OVER loan AS prev2_dpd,
       CASE WHEN dpd > prev_dpd THEN ['volatile', 'first_increase', 'worsened'][sign(prev_dpd - prev2_dpd) + 2]
            WHEN prev_dpd > greatest(dpd, prev2_dpd) THEN 'decreased'
            ELSE 'no_growth' END AS category
FROM readings
WINDOW loan AS (PARTITION BY loan_id ORDER BY snapshot_on, full_name)
QUALIFY dpd > 0 AND prev2_dpd IS NOT NULL
