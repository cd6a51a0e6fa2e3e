WITH run_ends AS (
    SELECT customer_sk, date_trunc('month', cal_date)::DATE AS first_day
    FROM fact_transactions JOIN dim_calendar USING (date_sk)
    GROUP BY 1, 2
    QUALIFY count_if(count(*) >= 2) OVER (PARTITION BY customer_sk ORDER BY first_day ROWS 2 PRECEDING) = 3
)
SELECT customer_sk, first_name || ' ' || last_name AS full_name, max(first_day) AS streak_month
FROM run_ends JOIN dim_customer USING (customer_sk)
GROUP BY ALL
