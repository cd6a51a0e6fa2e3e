SELECT product_name, risk_level,
       avg(annual_rate) AS avg_rate,
       trunc(avg(credit_score))::INT AS avg_score,
       rank() OVER (product ORDER BY (sum(annual_rate) * 10000)::HUGEINT / count(*) DESC)::INT AS rate_rank,
       rank() OVER (product ORDER BY trunc(avg(credit_score)) DESC NULLS LAST)::INT AS score_rank
FROM fact_loans JOIN dim_product USING (product_sk) JOIN dim_customer USING (customer_sk)
GROUP BY 1, 2
WINDOW product AS (PARTITION BY product_name)
