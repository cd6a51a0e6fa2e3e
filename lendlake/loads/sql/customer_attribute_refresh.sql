WITH first_days AS (
    SELECT customer_id, min(cal_date) AS first_day
    FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_customer USING (customer_sk)
    GROUP BY customer_id
), aged AS (
    SELECT *, floor((DATE '2024-12-31' - birth_date) / 365)::INT AS later,
           floor((DATE '2023-12-31' - birth_date) / 365)::INT AS earlier
    FROM dim_customer LEFT JOIN first_days USING (customer_id)
)
SELECT customer_sk, customer_id, valid_from, valid_to, is_current,
       if(later BETWEEN 0 AND 255, later, NULL) AS age,
       if(first_day <= '2024-12-31', first_day, NULL) AS first_txn_on,
       if(earlier BETWEEN 0 AND 255, earlier, NULL) AS previous_age,
       if(first_day <= '2023-12-31', first_day, NULL) AS previous_first_txn_on
FROM aged
