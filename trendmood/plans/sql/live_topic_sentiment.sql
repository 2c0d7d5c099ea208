-- The window that ended most recently at the newest valid record.
SELECT * FROM ${sliding_topic_sentiment} QUALIFY window_end = max(window_start) OVER ()
