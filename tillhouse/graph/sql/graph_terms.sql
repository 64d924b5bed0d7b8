SELECT *, regexp_extract(
    line_text,
    '^[ \t]*<([^ \t"<>]+)>[ \t]*<([^ \t"<>]+)>[ \t]*(?:<([^ \t"<>]+)>|"((?:[^"\\]|\\["\\nrt]|\\u[[:xdigit:]]{4}'
        || '|\\U[[:xdigit:]]{8})*)"(?:\^\^<([^ \t"<>]+)>|@([A-Za-z0-9-]+))?)[ \t]*\.[ \t]*\r?$',
    ['s', 'p', 'iri', 'body', 'datatype', 'lang']
) AS term
FROM graph_lines
