WITH cleared AS (
    SELECT seq, name AS old_name, description AS old_description,
           CASE WHEN trim(name, ' ') <> '' THEN name END AS new_name,
           CASE WHEN trim(description, ' ') <> '' THEN description END AS new_description,
           CASE WHEN new_name IS NOT DISTINCT FROM name
                 AND new_description IS NOT DISTINCT FROM description THEN 'untouched'
                WHEN new_name IS NULL AND new_description IS NULL THEN 'refused'
                ELSE 'updated'
           END AS outcome
    FROM products
)
SELECT seq,
       if(outcome = 'updated', new_name, old_name) AS name,
       if(outcome = 'updated', new_description, old_description) AS description,
       outcome
FROM cleared
