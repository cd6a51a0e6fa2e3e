WITH daily AS (
    SELECT *, date_trunc('month', cal_date)::DATE AS month FROM fact_loans JOIN dim_calendar USING (date_sk)
    QUALIFY row_number() OVER (PARTITION BY loan_id, cal_date ORDER BY snapshot_sk DESC) = 1
), kept AS (
    SELECT * FROM daily
    QUALIFY cal_date <= coalesce(min(cal_date) FILTER (is_written_off) OVER (PARTITION BY loan_id), cal_date)
), entries AS (
    SELECT loan_id, arg_min(product_sk, cal_date) AS product_sk, arg_min(principal, cal_date) AS principal,
           min(month) AS entered
    FROM kept GROUP BY loan_id
), loan_months AS (
    SELECT *, unnest(generate_series(entered, (SELECT max(cal_date) FROM dim_calendar), INTERVAL 1 MONTH))::DATE
               AS month
    FROM entries
), months AS (
    SELECT l.product_sk, l.month,
           sum(if(l.month = entered, l.principal, 0)) AS new_money,
           sum(if(is_written_off AND kept.month = l.month, balance, 0)) AS lost,
           sum(if(is_written_off, 0, balance)) AS closing,
           sum(if(is_written_off, 0, overdue)) AS late,
           count(*) FILTER (balance > 0 AND NOT is_written_off) AS open_loans
    FROM loan_months l ASOF JOIN kept ON l.loan_id = kept.loan_id AND last_day(l.month) >= cal_date
    GROUP BY ALL
)
SELECT product_sk, strftime(month, '%Y-%m') AS month_label,
       coalesce(lag(closing) OVER (PARTITION BY product_sk ORDER BY month), 0)::DECIMAL(28, 2) AS opening_balance,
       new_money::DECIMAL(28, 2) AS lent,
       (opening_balance + new_money - lost - closing)::DECIMAL(28, 2) AS repaid,
       lost::DECIMAL(28, 2) AS written_off,
       closing::DECIMAL(28, 2) AS closing_balance,
       late::DECIMAL(28, 2) AS closing_overdue,
       open_loans
FROM months
