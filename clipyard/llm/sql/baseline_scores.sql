-- The columns of document_scores that need no model. The empty token ends a text.
WITH folds AS (
    -- CRC-32 of the id's digits, bit by bit. 3988292384 is its reflected polynomial.
    SELECT doc_id, text, xor(4294967295, list_reduce(
        flatten([[(ascii(digit)::BIGINT >> n) & 1 FOR n IN range(8)]
                 FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next)),
        4294967295)) % 5 AS fold
    FROM documents
),
tokens AS (
    SELECT doc_id, fold = 1 AS held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folds
),
vocabulary AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
),
totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS n_all, count(*) AS n_distinct FROM vocabulary
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT n_all FROM totals) AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5::DOUBLE)
                 / (SELECT n_all + 0.5::DOUBLE * (n_distinct + 1) FROM totals))) AS base_score
FROM tokens
LEFT JOIN vocabulary USING (token)
GROUP BY doc_id, held_out
