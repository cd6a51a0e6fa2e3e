WITH new_keys AS (
    SELECT customer_sk, row_number() OVER (ORDER BY customer_sk) AS new_key FROM dim_customer
), transactions AS (
    SELECT new_key, commission - operating_cost AS money, channel_id IS NULL AS defaulted
    FROM fact_transactions JOIN new_keys USING (customer_sk) JOIN dim_calendar USING (date_sk)
    JOIN dim_product USING (product_sk) JOIN dim_merchant USING (merchant_sk) LEFT JOIN dim_channel USING (channel_sk)
), loans AS (
    SELECT new_key, balance AS money, channel_id IS NULL OR state_id IS NULL AS defaulted
    FROM fact_loans JOIN new_keys USING (customer_sk) JOIN dim_calendar USING (date_sk)
    JOIN dim_product USING (product_sk)
    LEFT JOIN dim_channel USING (channel_sk) LEFT JOIN dim_loan_state USING (state_sk)
    WHERE disbursed_date_sk IN (SELECT date_sk FROM dim_calendar)
)
SELECT 'fact_transactions' AS table_name, count(*) AS loaded_rows,
       (SELECT count(*) FROM fact_transactions) - count(*) AS rejected_rows, nullif(count(*), 0) AS max_key,
       count(*) FILTER (defaulted) AS defaulted_rows, coalesce(sum(new_key), 0)::BIGINT AS customer_key_sum,
       coalesce(sum(money), 0)::DECIMAL(24, 4) AS money_total
FROM transactions
UNION ALL
SELECT 'fact_loans', count(*), (SELECT count(*) FROM fact_loans) - count(*), nullif(count(*), 0),
       count(*) FILTER (defaulted), coalesce(sum(new_key), 0)::BIGINT, coalesce(sum(money), 0)::DECIMAL(24, 4)
FROM loans
UNION ALL SELECT 'dim_calendar', count(*), 0, max(date_sk), NULL, NULL, NULL FROM dim_calendar
UNION ALL SELECT 'dim_customer', count(*), 0, nullif(count(*), 0), NULL, NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 0, nullif(count(*), 0), NULL, NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_merchant', count(*), 0, nullif(count(*), 0), NULL, NULL, NULL FROM dim_merchant
