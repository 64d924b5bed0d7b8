WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 5 AS cut FROM trimmed
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT cut), '') AS text,
        count(*) FILTER (cut) AS n_removed_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
