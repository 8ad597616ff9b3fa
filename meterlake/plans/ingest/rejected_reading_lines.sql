SELECT file_path, line_no, line,
       CASE WHEN len(f) <> 3 THEN 'field_count'
            WHEN list_contains(f, '') THEN 'empty_field'
            WHEN list_has_any(f, ['MeterId', 'consumption']) THEN 'header'
            WHEN datetime IS NULL THEN 'bad_time'
            ELSE 'bad_number' END AS reason
FROM {{parsed_lines}}
WHERE NOT valid
