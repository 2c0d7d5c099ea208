-- The valid feed records.
SELECT record_id, record_ts, arrived_at, title, score FROM ${decoded_records} WHERE is_valid
