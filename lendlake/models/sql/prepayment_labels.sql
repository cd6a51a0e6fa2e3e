WITH loans AS (
    SELECT loan_id, arg_min(disbursed_date_sk, (date_sk, snapshot_sk)) AS date_sk,
           (count(*) FILTER (balance = 0 AND NOT is_written_off AND cal_date < maturity_date) > 0)::INT AS label
    FROM fact_loans LEFT JOIN dim_calendar USING (date_sk)
    GROUP BY loan_id
)
SELECT loan_id, if(cal_date < '2023-07-01', 'train', if(cal_year = 2023, 'test', 'score')) AS data_split, label
FROM loans JOIN dim_calendar USING (date_sk)
