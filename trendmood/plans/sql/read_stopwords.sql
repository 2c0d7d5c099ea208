-- The distinct stripped lines of the stop list.
SELECT regexp_replace(raw_line, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS word,
       count(*) AS n_lines
FROM stopword_lines
WHERE word <> ''
GROUP BY word
