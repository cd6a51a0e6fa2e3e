WITH usage AS (
    SELECT segment, channel_name, count(*) AS txn_count,
           ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::INT AS hundredths
    FROM fact_transactions JOIN dim_channel USING (channel_sk) JOIN dim_customer USING (customer_sk)
    WHERE status = 'success'
    GROUP BY 1, 2
)
SELECT * EXCLUDE (hundredths), printf('%d,%02d', hundredths // 100, hundredths % 100) AS usage_pct FROM usage
