SELECT product_name, status, commission, operating_cost,
       sum(commission - operating_cost)::DECIMAL(24, 4) AS margin,
       rank() OVER (PARTITION BY product_name ORDER BY sum(commission - operating_cost)) AS margin_rank
FROM fact_transactions JOIN dim_product USING (product_sk)
WHERE status = 'success'
GROUP BY 1, 2, 3, 4
