WITH versions AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_sk) AS next_start,
           count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_versions
    FROM dim_customer
), checks AS (
    SELECT customer_sk,
           unnest([
               CASE WHEN next_start <= coalesce(valid_to, next_start) THEN 'overlap' END,
               CASE WHEN next_start > valid_to + 1 THEN 'gap' END,
               CASE WHEN valid_to < valid_from THEN 'reversed_interval' END,
               CASE WHEN is_current <> (valid_to IS NULL) THEN 'flag_mismatch' END,
               CASE WHEN is_current AND current_versions > 1 THEN 'several_current' END,
               CASE WHEN next_start IS NULL AND current_versions = 0 THEN 'no_current' END
           ]) AS problem,
           customer_id
    FROM versions
)
SELECT * FROM checks WHERE problem IS NOT NULL
