-- json_valid lets trailing commas, NaN and Infinity through, so they are sought outside strings.
SELECT id,
       CASE WHEN metadata IS NULL THEN 'absent'
            WHEN json_valid(metadata) AND NOT regexp_matches(
                regexp_replace(metadata, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
            ) THEN 'valid'
            ELSE 'invalid'
       END AS json_state
FROM videos
