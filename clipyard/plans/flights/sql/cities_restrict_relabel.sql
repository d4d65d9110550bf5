WITH ends AS (
    SELECT translate(unnest([from_label, to_label]),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM flights
),
labels AS (
    SELECT seq, label,
           translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM cities
),
blocked AS (
    SELECT lowered, count(*) AS n_blockers
    FROM ends
    WHERE lowered <> trim(lowered, ' ')
    GROUP BY lowered
)
SELECT seq, labels.label AS old_label,
       CASE WHEN n_blockers > 0 THEN labels.label ELSE trim(lowered, ' ') END AS label,
       CASE WHEN n_blockers > 0 THEN '23000' END AS error_code,
       n_blockers
FROM labels LEFT JOIN blocked USING (lowered)
