SELECT channel_id, cal_year, cal_month, list(response_ms) AS response_times
FROM fact_transactions JOIN dim_calendar USING (date_sk) JOIN dim_channel USING (channel_sk)
WHERE response_ms IS NOT NULL
GROUP BY ALL
