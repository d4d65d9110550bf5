WITH ends AS (
    SELECT id, from_label AS label, true AS leaves FROM flights
    UNION ALL
    SELECT id, to_label, false FROM flights
),
traffic AS (
    SELECT seq, cities.label, is_deleted,
           count(id) FILTER (leaves) AS n_departures,
           count(id) FILTER (NOT leaves) AS n_arrivals,
           count(DISTINCT id) AS n_flights
    FROM cities
    LEFT JOIN ends
      ON translate(ends.label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
       = translate(cities.label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY ALL
)
SELECT seq, label, n_departures, n_arrivals, n_flights,
       is_deleted IS TRUE AND n_flights = 0 AS deleted,
       CASE WHEN is_deleted AND n_flights > 0 THEN '23000' END AS error_code
FROM traffic
