WITH latest AS (
    SELECT * FROM fact_loans
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY date_sk DESC, snapshot_sk DESC) = 1
), cells AS (
    SELECT product_name, channel_name, count(*) AS open_loans,
           sum(balance)::DECIMAL(24, 2) AS balance, sum(overdue)::DECIMAL(24, 2) AS overdue
    FROM latest JOIN dim_product USING (product_sk) JOIN dim_channel USING (channel_sk)
    WHERE latest.balance > 0 AND NOT is_written_off
    GROUP BY ALL
)
SELECT *,
       balance / nullif(sum(balance) OVER (), 0) AS balance_share,
       overdue / nullif(sum(overdue) OVER (), 0) AS overdue_share
FROM cells
