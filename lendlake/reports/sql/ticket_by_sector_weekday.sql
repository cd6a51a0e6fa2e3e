SELECT sector, weekday_no, day_name,
       avg(amount) AS avg_ticket,
       count(*) AS txn_count,
       rank() OVER (PARTITION BY day_name ORDER BY (sum(amount) * 100)::HUGEINT / count(*) DESC)::INT AS ticket_rank,
       rank() OVER (PARTITION BY day_name ORDER BY count(*) DESC)::INT AS volume_rank,
       CASE WHEN greatest(ticket_rank, volume_rank) <= 3 THEN 'top_both' WHEN ticket_rank <= 3 THEN 'high_ticket'
            WHEN volume_rank <= 3 THEN 'high_volume' ELSE 'standard' END AS category
FROM fact_transactions JOIN dim_merchant USING (merchant_sk) JOIN dim_calendar USING (date_sk)
WHERE status = 'success'
GROUP BY 1, 2, 3
