SELECT *, unnest(index_columns, recursive := true) FROM index_catalog
