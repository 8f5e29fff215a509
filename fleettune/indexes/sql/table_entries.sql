SELECT *, unnest(table_columns, recursive := true) FROM table_catalog
