-- Pairs of hashtags that share at least two posts.
WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS holders FROM ${post_hashtags}
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_posts,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM tags AS a JOIN tags AS b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.holders, b.holders
HAVING count(*) >= 2
