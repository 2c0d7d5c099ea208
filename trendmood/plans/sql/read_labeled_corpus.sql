-- The id,label,text lines of both labelled files, cut at their first two commas.
WITH lines AS (
    SELECT 'train' AS corpus, line_id, raw_line FROM train_lines
    UNION ALL
    SELECT 'test', line_id, raw_line FROM test_lines
), cut AS (
    SELECT corpus, line_id,
           regexp_extract(raw_line, '(?s)^([^,]*),[\t-\r\x85\p{Z}]*([+-]?[0-9]+)[\t-\r\x85\p{Z}]*,(.*)$',
                          ['id', 'label', 'text']) AS fields
    FROM lines
)
SELECT corpus, line_id,
       try_cast(fields.label AS INTEGER) IS NOT NULL AS is_valid,
       CASE WHEN is_valid THEN fields.id END AS source_id,
       try_cast(fields.label AS INTEGER) AS label,
       CASE WHEN is_valid THEN fields.text END AS text
FROM cut
