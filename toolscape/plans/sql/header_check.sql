WITH ${headers}
SELECT file_name, len(missing) = 0 AS schema_ok,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF NOT list_contains(required, name)], ','), '') AS extra_columns,
    record_count
FROM headers
