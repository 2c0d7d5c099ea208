-- Posts without location tags, mentions, bracketed headlines and zero-width spaces.
SELECT post_id,
       (text).regexp_replace('\{%.+?%\}', ' ', 'g')
             .regexp_replace('@.+?(?: |(\n?)$)', ' \1', 'g')
             .regexp_replace('【.+?】', ' ', 'g')
             .replace(chr(8203), ' ') AS cleaned
FROM posts
