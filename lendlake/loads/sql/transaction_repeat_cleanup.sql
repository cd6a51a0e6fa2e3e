WITH fates AS (
    SELECT *, txn_sk = max(txn_sk) OVER (PARTITION BY txn_id) AS stays FROM fact_transactions
)
SELECT coalesce(strftime(cal_date, '%Y-%m'), 'unknown') AS month_label,
       count(*) FILTER (stays) AS kept_rows,
       sum(if(stays, amount, 0))::DECIMAL(24, 2) AS kept_amount,
       count(*) FILTER (NOT stays) AS removed_rows,
       sum(if(stays, 0, amount))::DECIMAL(24, 2) AS removed_amount
FROM fates LEFT JOIN dim_calendar USING (date_sk)
GROUP BY 1
