SELECT '$1' AS table_name, column_name, figures.*
FROM (
    UNPIVOT (
        SELECT {'num_rows': count(*), 'num_nulls': count(*) - count(COLUMNS(*)),
                'num_distinct': count(DISTINCT COLUMNS(*)),
                'low_value': min(COLUMNS(*))::VARCHAR, 'high_value': max(COLUMNS(*))::VARCHAR}
        FROM $1
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
