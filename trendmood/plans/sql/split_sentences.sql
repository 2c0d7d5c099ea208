-- The stripped, non-empty pieces of each post between full-width sentence marks.
WITH pieces AS (
    SELECT post_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS position
    FROM (SELECT post_id, regexp_split_to_array(text, '[。！？]') AS parts FROM posts)
), stripped AS (
    SELECT *, regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS sentence
    FROM pieces
)
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY position) - 1)::INTEGER AS sentence_no, sentence
FROM stripped
WHERE sentence <> ''
