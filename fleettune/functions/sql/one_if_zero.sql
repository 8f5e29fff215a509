CASE WHEN $1 = 0 THEN 1 ELSE $1 END
