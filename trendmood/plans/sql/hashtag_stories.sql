-- The connected components of the related hashtags.
WITH RECURSIVE tags AS ${post_hashtags},
pairs AS ${related_hashtags},
links AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS one, unnest([hashtag_b, hashtag_a]) AS other FROM pairs
), reached(origin, hashtag) AS (
    SELECT hashtag, hashtag FROM tags
    UNION
    SELECT origin, other FROM reached JOIN links ON hashtag = one AND other > origin
), named AS (
    SELECT hashtag, min(origin) AS story FROM reached GROUP BY hashtag
), totals AS (
    SELECT story, count(DISTINCT hashtag) AS story_size, count(DISTINCT post_id) AS story_posts
    FROM named JOIN tags USING (hashtag)
    GROUP BY story
)
SELECT hashtag, story, story_size, story_posts FROM named JOIN totals USING (story)
