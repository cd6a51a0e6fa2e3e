WITH margins AS (
    SELECT segment, channel_name, commission - operating_cost AS earned
    FROM fact_transactions JOIN dim_customer USING (customer_sk) JOIN dim_channel USING (channel_sk)
    WHERE status = 'success'
), levels AS (
    SELECT 'segment_channel' AS breakdown, * FROM margins
    UNION ALL SELECT 'segment', segment, NULL, earned FROM margins
    UNION ALL SELECT 'channel', NULL, channel_name, earned FROM margins
    UNION ALL SELECT 'total', NULL, NULL, earned FROM margins
)
SELECT breakdown, segment, channel_name,
       count(*) AS txn_count,
       sum(earned)::DECIMAL(24, 4) AS margin,
       sum(earned) / (SELECT nullif(sum(earned), 0) FROM margins) AS margin_share
FROM levels
GROUP BY 1, 2, 3
