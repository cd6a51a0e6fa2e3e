SELECT customer_sk, first_name || ' ' || last_name AS full_name,
       (DATE '2024-12-31' - max(cal_date))::INT AS recency,
       count(*) AS frequency,
       sum(amount)::DECIMAL(24, 2) AS monetary,
       ntile(3) OVER (ORDER BY recency, customer_sk)::INT AS r_score,
       ntile(3) OVER (ORDER BY frequency, customer_sk)::INT AS f_score,
       ntile(3) OVER (ORDER BY monetary, customer_sk)::INT AS m_score,
       ['GOLDEN', 'SILVER', 'BRONZE'][greatest(r_score, f_score, m_score)] AS rfm_segment
FROM fact_transactions JOIN dim_customer USING (customer_sk) JOIN dim_calendar USING (date_sk)
WHERE status = 'success'
GROUP BY 1, 2
