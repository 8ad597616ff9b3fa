-- The messages that hold a reading, redeliveries included.
SELECT message_id, publish_time, datetime, consumption, meter_id FROM {{parsed_messages}} WHERE valid
