try_cast(doc ->> '$1' AS BIGINT) AS $1
