SELECT '$1', '$2', 0, 'KEY', count(*), count(DISTINCT row($2))
FROM (SELECT COLUMNS(*)::VARCHAR FROM $1)
WHERE coalesce($2) IS NOT NULL
