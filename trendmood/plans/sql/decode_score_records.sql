-- Every feed record, with title and score only if it is valid.
SELECT record_id, record_ts, is_valid, if(is_valid, title, NULL) AS title, if(is_valid, score, NULL) AS score
FROM ${decoded_records}
