WITH declared(table_name, key_column, optional, lengths) AS (VALUES
    ('dim_calendar', 'date_sk', ['holiday_name'], MAP {'month_name': 20, 'day_name': 20, 'holiday_name': 60}),
    ('dim_customer', 'customer_sk',
     ['birth_date', 'gender', 'district', 'department', 'education', 'credit_score', 'acquisition_channel', 'valid_to'],
     MAP {'customer_id': 20, 'first_name': 100, 'last_name': 100, 'document_type': 10, 'document_number': 15,
          'gender': 1, 'district': 80, 'department': 80, 'education': 40, 'segment': 30, 'risk_level': 20,
          'acquisition_channel': 40}),
    ('dim_product', 'product_sk',
     ['category', 'term_days', 'reference_rate', 'min_amount', 'max_amount', 'launched_on'],
     MAP {'product_id': 20, 'product_name': 100, 'product_type': 40, 'category': 60, 'currency': 3}),
    ('dim_merchant', 'merchant_sk', ['tax_id', 'sector_group', 'district', 'department', 'mdr', 'joined_on'],
     MAP {'merchant_id': 20, 'merchant_name': 150, 'tax_id': 11, 'sector': 80, 'sector_group': 60,
          'merchant_size': 20, 'district': 80, 'department': 80}),
    ('dim_channel', 'channel_sk', ['platform', 'unit_cost'],
     MAP {'channel_id': 20, 'channel_name': 60, 'channel_type': 40, 'platform': 40}),
    ('dim_loan_state', 'state_sk', ['regulatory_category', 'dpd_min', 'dpd_max', 'provision_rate'],
     MAP {'state_id': 20, 'state_name': 60, 'regulatory_category': 20}),
    ('fact_transactions', 'txn_sk', ['failure_reason', 'response_ms'],
     MAP {'txn_id': 40, 'status': 30, 'failure_reason': 100, 'txn_time': 8}),
    ('fact_loans', 'snapshot_sk', ['installment', 'installments_total', 'installments_paid'], MAP {'loan_id': 40})
), cells(table_name, column_name, cell) AS (
    SELECT 'dim_calendar', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_calendar) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_merchant', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_merchant) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_channel', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_channel) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_loan_state', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_loan_state) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_transactions) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_loans', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_loans) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
), checked AS (
    SELECT table_name, column_name, cell, cells.table_name AS row_of, column_name = key_column AS is_key,
           list_contains(optional, column_name) AS is_optional, lengths[column_name] AS max_length
    FROM declared JOIN information_schema.columns USING (table_name) LEFT JOIN cells USING (table_name, column_name)
), known_keys AS (
    SELECT DISTINCT column_name AS key_name, cell AS key_value FROM checked WHERE is_key
)
SELECT table_name, column_name, 'primary_key' AS rule_name, count(row_of) - count(DISTINCT cell) AS violations
FROM checked WHERE is_key GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'not_null', count(row_of) - count(cell)
FROM checked WHERE NOT is_optional GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length', count(*) FILTER (length(cell) > max_length)
FROM checked WHERE max_length IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'foreign_key', count(cell) - count(key_value)
FROM checked LEFT JOIN known_keys ON key_name = replace(column_name, 'disbursed_', '') AND key_value = cell
WHERE suffix(column_name, '_sk') AND NOT is_key GROUP BY ALL
