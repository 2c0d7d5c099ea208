-- Each valid message once.
SELECT DISTINCT record_id, record_ts::DATE AS utc_day, record_ts, title, score FROM ${valid_scores}
