SELECT meter_id, datetime, consumption FROM readings ANTI JOIN meters USING (meter_id)
