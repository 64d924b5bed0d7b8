SELECT file_name, line_text FROM graph_terms WHERE term.s = '' AND NOT regexp_matches(line_text, '^[ \t]*(#|\r?$)')
