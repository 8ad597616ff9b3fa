SELECT * FROM {{file_entries}}
