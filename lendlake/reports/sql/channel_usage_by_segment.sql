SELECT segment, channel_name, count(*) AS txn_count, 100 * count(*) / sum(count(*)) OVER () AS usage_pct
FROM fact_transactions JOIN dim_channel USING (channel_sk) JOIN dim_customer USING (customer_sk)
WHERE status = 'success'
GROUP BY 1, 2
