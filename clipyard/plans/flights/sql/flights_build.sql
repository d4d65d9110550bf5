WITH labels AS (
    SELECT translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label,
           count(*) AS n, max(name) AS name
    FROM cities
    WHERE coalesce(length(label), 0) <= 100 AND coalesce(length(name), 0) <= 100
    GROUP BY 1
),
judged AS (
    SELECT id, coalesce(origin.n, 0) AS n_from, coalesce(destination.n, 0) AS n_to,
           CASE WHEN from_label IS NOT NULL AND n_from = 0 THEN 'unknown_from'
                WHEN to_label IS NOT NULL AND n_to = 0 THEN 'unknown_to'
                WHEN n_from > 1 OR n_to > 1 THEN 'ambiguous'
                ELSE 'listed' END AS outcome,
           origin.name AS origin_name, destination.name AS destination_name
    FROM flights
    LEFT JOIN labels AS origin ON origin.label
        = translate(from_label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    LEFT JOIN labels AS destination ON destination.label
        = translate(to_label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT id, n_from, n_to, outcome,
       CASE WHEN outcome = 'listed' THEN origin_name END AS from_name,
       CASE WHEN outcome = 'listed' THEN destination_name END AS to_name
FROM judged
