WITH blanked AS (
    SELECT *, regexp_replace(sql_text, '(?s)''(?:[^'']|'''')*(?:''|\z)|/\*.*?(?:\*/|\z)|--[^\n]*', ' ', 'g') AS code
    FROM sql_cursors
    WHERE sql_text IS NOT NULL
), spaced AS (
    SELECT *, regexp_extract_all({{statements/ascii_upper | code}}, '[\p{L}\p{Nd}_]+|[^ \t-\r]') AS tokens,
           ' ' || coalesce(array_to_string(tokens, ' '), '') || ' ' AS line,
           regexp_extract(line, ' WHERE( .*)', 1) AS filters
    FROM blanked
)
SELECT instance_id, sql_id, child_number, elapsed_time,
       contains(line, ' SELECT * ') AS select_star,
       contains(line, ' NOT IN ( SELECT ') AS not_in_subquery,
       regexp_matches(filters, ' (UPPER|LOWER|YEAR) \(') AS function_in_filter,
       contains(filters, ' OR ') AS or_in_filter,
       contains(line, ' HAVING ') AND NOT contains(line, ' WHERE ') AS having_without_where
FROM spaced
