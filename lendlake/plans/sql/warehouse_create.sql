WITH described AS (
    SELECT table_name, column_name, ordinal_position::INT AS ordinal,
           replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type
    FROM information_schema.columns
    WHERE prefix(table_name, 'dim_') OR prefix(table_name, 'fact_')
    UNION ALL
    SELECT 'fact_transactions', 'margin', 15, 'decimal(11,4)'
)
SELECT split_part(table_name, '_', 1) AS namespace_name, *,
       CASE table_name WHEN 'dim_channel' THEN (SELECT count(*) FROM dim_channel)
                       WHEN 'dim_loan_state' THEN (SELECT count(*) FROM dim_loan_state) ELSE 0 END AS row_count
FROM described
