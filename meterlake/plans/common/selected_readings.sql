-- The valid lines of the files that ingest reads.
SELECT file_path, datetime, consumption, meter_id
FROM {{parsed_lines}}
WHERE valid AND regexp_full_match(file_path, 'RN-[^/]*/[^/]*/15min/[^/]*\.csv')
