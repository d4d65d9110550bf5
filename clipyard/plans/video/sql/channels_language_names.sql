WITH languages (label, name) AS (
    VALUES ('en', 'English'), ('ru', 'Русский'), ('it', 'Italiano'), ('pl', 'Polski'), ('ja', '日本語')
)
SELECT id, primary_language, name AS language_name
FROM channels
LEFT JOIN languages
    ON label = lower(primary_language) AND regexp_full_match(primary_language, '[A-Za-z]+')
