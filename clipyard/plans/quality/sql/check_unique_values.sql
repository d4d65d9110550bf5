WITH unique_values (table_name, row_id, stored_value) AS (
    SELECT 'users', id, email FROM users
    UNION ALL
    SELECT 'channels', id, channel_name FROM channels
)
SELECT *, min(row_id) OVER (PARTITION BY table_name, lower(stored_value)) AS first_id
FROM unique_values
WHERE stored_value IS NOT NULL
QUALIFY row_id > first_id
