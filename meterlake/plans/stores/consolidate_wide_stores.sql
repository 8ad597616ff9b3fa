SELECT store, record_name, sensor_type, meter_id, count(*) AS row_count, max(datetime) AS last_reading,
       if(store = 'batch', 'meterID', 'MeterId') AS id_column, if(store = 'batch', 'sensorType', 'Type') AS type_column
FROM (SELECT 'batch' AS store, record_name, sensor_type, meter_id, datetime FROM wide_readings
      UNION ALL
      SELECT 'stream', record_name, sensor_type, meter_id, datetime
      FROM {{valid_messages}} JOIN {{file_entries}} USING (meter_id)
      UNION ALL
      SELECT 'keyed', record_name, sensor_type, meter_id, datetime FROM {{keyed_rows}})
GROUP BY store, record_name, sensor_type, meter_id
