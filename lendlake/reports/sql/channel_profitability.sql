SELECT channel_name, channel_type, avg(commission - operating_cost) AS avg_margin, count(*) AS txn_count
FROM fact_transactions JOIN dim_channel USING (channel_sk)
WHERE status = 'success'
GROUP BY ALL
