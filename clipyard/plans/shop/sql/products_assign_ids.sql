SELECT seq,
       coalesce(
           p.id,
           greatest(max(p.id) OVER (), 0) + row_number() OVER (PARTITION BY p.id ORDER BY seq)
       ) AS id,
       p.id IS NULL AS assigned
FROM products p
