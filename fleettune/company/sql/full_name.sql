coalesce(first_name, '') || ' ' || coalesce(last_name, '')
