WITH counts(table_name, row_count) AS (
    SELECT 'dim_calendar', count(*) FROM dim_calendar
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_merchant', count(*) FROM dim_merchant
    UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
    UNION ALL SELECT 'dim_loan_state', count(*) FROM dim_loan_state
    UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
    UNION ALL SELECT 'fact_loans', count(*) FROM fact_loans
)
SELECT * FROM counts UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM counts
