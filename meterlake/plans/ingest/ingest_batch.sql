SELECT * EXCLUDE (file_path) FROM {{selected_readings}} JOIN {{file_entries}} USING (meter_id)
