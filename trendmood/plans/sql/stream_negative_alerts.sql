-- The clearly negative windows that do not directly follow another.
WITH negative AS (
    SELECT title, window_end, n, avg_score FROM ${sliding_topic_sentiment} WHERE n >= 5 AND round(avg_score, 9) < 0.3
)
SELECT *
FROM negative AS later
ANTI JOIN negative AS earlier
    ON earlier.title = later.title AND earlier.window_end + INTERVAL 10 SECOND = later.window_end
