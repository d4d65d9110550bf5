WITH changes AS (
    SELECT asked.*,
           (SELECT count(*) FROM products WHERE category_id = old_id) AS n_products,
           id IS NOT NULL AS known,
           id IS NULL OR old_id IS NOT DISTINCT FROM new_id AS skipped
    FROM category_id_changes asked
    LEFT JOIN categories ON id = old_id
),
alone AS (
    SELECT *,
           CASE WHEN skipped THEN 'skipped'
                WHEN new_id IS NULL THEN 'not_null'
                WHEN new_id IN (SELECT id FROM categories)
                  OR EXISTS (FROM changes e
                             WHERE NOT e.skipped AND e.seq < c.seq
                               AND (e.old_id = c.old_id OR e.new_id = c.new_id))
                THEN 'conflict'
                WHEN n_products > 0 THEN 'blocked'
           END AS verdict
    FROM changes c
),
judged AS (
    SELECT *,
           CASE WHEN verdict IS NOT NULL THEN verdict
                WHEN bool_or(verdict <> 'skipped') OVER (PARTITION BY statement_id)
                THEN 'rolled_back'
                ELSE 'changed'
           END AS outcome
    FROM alone
)
SELECT seq, statement_id, old_id, new_id, n_products, outcome,
       coalesce(max(new_id) FILTER (outcome = 'changed') OVER (PARTITION BY old_id),
                CASE WHEN known THEN old_id END) AS id_after
FROM judged
