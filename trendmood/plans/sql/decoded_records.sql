-- Every feed record with its times in UTC and, where they can be read, its title and score.
WITH texts AS (
    SELECT record_id, timezone('UTC', record_ts) AS record_ts, timezone('UTC', arrived_at) AS arrived_at,
           try_cast(try(decode(record_value)) AS JSON) AS outer_value
    FROM score_records
), payloads AS (
    SELECT *, if(json_type(outer_value) = 'VARCHAR', try_cast(outer_value ->> '$' AS JSON), outer_value) AS payload
    FROM texts
), members AS (
    -- Reversed, so that the last of a repeated name is found first.
    SELECT *, list_reverse(json_keys(payload)) AS names, list_reverse(json_extract(payload, '$.*')) AS contents,
           contents[list_position(names, 'title')] AS raw_title,
           contents[list_position(names, 'sentiment_score')] AS raw_score
    FROM payloads
)
SELECT record_id, record_ts, arrived_at,
       CASE WHEN NOT list_contains(names, 'title') THEN ''
            WHEN json_type(raw_title) = 'NULL' THEN 'None'
            WHEN json_type(raw_title) = 'VARCHAR' OR regexp_full_match(raw_title, '-?[0-9]+') THEN raw_title ->> '$'
       END AS title,
       CASE WHEN NOT list_contains(names, 'sentiment_score') THEN 0.5
            WHEN regexp_full_match(raw_score ->> '$', '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(raw_score ->> '$' AS DOUBLE)
       END AS score,
       coalesce(json_type(payload) = 'OBJECT' AND title IS NOT NULL AND isfinite(score), false) AS is_valid
FROM members
