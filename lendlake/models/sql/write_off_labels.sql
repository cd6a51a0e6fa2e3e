WITH loans AS (
    SELECT loan_id, arg_min(disbursed_date_sk, (date_sk, snapshot_sk)) AS date_sk, bool_or(is_written_off)::INT AS label
    FROM fact_loans
    GROUP BY loan_id
)
SELECT loan_id, if(cal_date < '2023-07-01', 'train', if(cal_year = 2023, 'test', 'score')) AS data_split, label
FROM loans JOIN dim_calendar USING (date_sk)
