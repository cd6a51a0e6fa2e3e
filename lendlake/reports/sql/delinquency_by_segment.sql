SELECT segment,
       sum(overdue) / nullif(sum(balance), 0) AS delinquency_rate,
       count(DISTINCT loan_id) FILTER (dpd > 0) AS delinquent_loans,
       count(DISTINCT loan_id) AS total_loans,
       100 * delinquent_loans / total_loans AS pct_delinquent,
       if(delinquent_loans BETWEEN 20 AND 50, 'low', 'high') AS delinquency_label
FROM fact_loans JOIN dim_customer USING (customer_sk)
GROUP BY segment
