SELECT split_part(split_part(file_path, '/', -1), '_', 3) AS file_key, * FROM {{flat_weather}} WHERE file_key <> ''
