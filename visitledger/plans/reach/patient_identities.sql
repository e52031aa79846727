-- DuckDB's levenshtein counts bytes, so the characters of each pair are first renamed to single bytes.
WITH RECURSIVE names AS (
    SELECT phone_key, name_key, count(*) AS messages
    FROM patient_keyed_messages
    WHERE NOT training AND phone_key IS NOT NULL AND name_key IS NOT NULL
    GROUP BY 1, 2
), pairs AS (
    SELECT phone_key, a.name_key, b.name_key AS other,
           list_distinct(string_split(a.name_key || b.name_key, '')) AS alphabet,
           array_to_string(alphabet, '') AS letters,
           array_to_string([chr(i::INTEGER) FOR i IN generate_series(1, len(alphabet))], '') AS bytes
    FROM names a
    JOIN names b USING (phone_key)
    WHERE abs(length(a.name_key) - length(b.name_key)) <= 1
), neighbours AS (
    SELECT phone_key, name_key, other
    FROM pairs
    WHERE levenshtein(translate(name_key, letters, bytes), translate(other, letters, bytes)) <= 1
), reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.phone_key, r.name_key, n.other
    FROM reachable r
    JOIN neighbours n ON n.phone_key = r.phone_key AND n.name_key = r.other
)
SELECT r.phone_key, r.name_key, first(other ORDER BY n.messages DESC, other) AS canonical_name,
       max(n.messages) FILTER (other = r.name_key) AS messages, count(*) AS spellings
FROM reachable r
JOIN names n ON n.phone_key = r.phone_key AND n.name_key = other
GROUP BY 1, 2
