SELECT DISTINCT
    term.s AS subject,
    term.p AS predicate,
    coalesce(nullif(term.iri, ''), array_to_string([
        CASE
            WHEN piece[1] <> '\' THEN piece
            WHEN piece[2] IN ('u', 'U') THEN chr(CAST('0x' || piece[3:] AS INTEGER))
            ELSE translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9))
        END
        FOR piece IN regexp_extract_all(term.body, '\\u.{4}|\\U.{8}|\\.|[^\\]+')
    ], ''), '') AS object_value,
    coalesce(term.iri <> '', false) AS is_iri,
    nullif(term.datatype, '') AS datatype,
    nullif(term.lang, '') AS lang
FROM graph_terms
WHERE term.s <> ''
