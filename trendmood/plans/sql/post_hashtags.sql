-- Each post's distinct hashtags.
SELECT DISTINCT post_id, unnest(regexp_extract_all(text, '#([^#\n]+)#', 1)) AS hashtag
FROM posts
